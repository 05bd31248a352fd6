"""Secret scanning by corpus-wide ownership frequency.

Regex detectors find candidates, which are classified using corpus statistics. A value found in many
repositories across several owners is treated as a copied example. A high-entropy value with few
owners is probably a live credential. Only SHA-256 hashes of the values are aggregated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import count_matches, let, null_to_empty, prefix_scan
from touchline.llm.rows import row_struct
from touchline.operators.skew import salted_join
from touchline.sources.folders import checkpoint_to_shared_folder

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` is a candidate secret if it meets ``min_length``.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches from these detectors are always reported, along with their verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Matches any long mixed-case token containing a digit. Reported only if classified as live.
OWNED_DETECTOR = Detector(
    "owned",
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[A-Z])[\w+/-]*[a-z][\w+/-]*+=*",
)
DETECTORS = (*BASE_DETECTORS, OWNED_DETECTOR)

# Keywords that mark placeholder values in documentation.
PLACEHOLDER_PATTERN = (
    "(?i)changeme|dummy|example|placeholder|redacted|sample|xxxx|your[_-]"
)
MIN_ENTROPY_BITS = 2.5
# Random tokens switch between digits, uppercase and lowercase far more often than identifiers do.
CHARACTER_RUN_PATTERN = "[0-9]+|[A-Z][a-z]*|[a-z]+"
MIN_RUNS_PER_CHARACTER = 0.35


@dataclass(frozen=True)
class OwnershipSettings:
    """Document provenance columns and the thresholds for classifying a value as an example.

    By default, each source is an owner and each document is a repository. Nulls count as a single
    unknown owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


DEFAULT_OWNERSHIP = OwnershipSettings()


def scan_secrets(
    docs: DataFrame, ownership: OwnershipSettings = DEFAULT_OWNERSHIP
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` found in the full text of each input row.

    Spans are ordered by start, then by detector. Each has ``kind``, ``start`` and exclusive
    ``end`` as zero-based code point offsets, ``secret_hash``, the value's corpus-wide ``n_owners``
    and ``n_repositories``, and a ``verdict`` of live, example or placeholder. ``start`` is the
    offset of the value; ``match_start`` is the offset of the full match, including the variable
    name in an assignment.

    Null text has no spans. Rows with null or duplicate ids are reported separately, and duplicates
    do not inflate owner or repository counts. Extra columns are ignored, and empty input returns
    an empty result.
    """
    return _with_spans(docs, F.col("doc_id"), ownership).select("carried.*", "spans")


def redact_secrets(
    docs: DataFrame, ownership: OwnershipSettings = DEFAULT_OWNERSHIP
) -> DataFrame:
    """Redact the spans found by ``scan_secrets``, preserving all rows and columns of ``docs``.

    Live credentials become ``[SECRET]`` and other spans become ``[EXAMPLE]``. Overlapping spans
    are merged. If an ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    text = F.col("clean_text")
    redacted = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", n_chars)
    has_spans = F.size("spans") > 0
    return (
        _with_spans(docs, row_struct(), ownership)
        .select("carried.row", "spans")
        .withColumn(
            "clean_text",
            F.when(has_spans, _redact_spans(F.col("row.text"), F.col("spans"))),
        )
        .select(F.when(has_spans, redacted).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame, passthrough: Column, ownership: OwnershipSettings
) -> DataFrame:
    scanned = checkpoint_to_shared_folder(
        docs.select(
            F.struct(passthrough).alias("carried"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col(ownership.owner).alias("owner"),
            F.col(ownership.repository).alias("repository"),
            _candidate_spans(null_to_empty("text")).alias("candidates"),
        )
    )
    candidates = scanned.select("row_id", "owner", "repository", F.inline("candidates"))
    classified = _classify_candidates(
        checkpoint_to_shared_folder(candidates), ownership
    )
    span = F.struct(
        *(
            "start",
            "precedence",
            "kind",
            "end",
            "match_start",
            "byte_start",
            "byte_end",
        ),
        *("secret_hash", "n_owners", "n_repositories", "verdict"),
    )
    spans = (
        classified.filter(
            (F.col("kind") != OWNED_DETECTOR.kind) | (F.col("verdict") == LIVE)
        )
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    # Join only the few rows that have candidates, so the rest avoid the shuffle.
    has_candidates = F.size("candidates") > 0
    return (
        scanned.filter(has_candidates)
        .join(spans, "row_id", "left")
        .unionByName(scanned.filter(~has_candidates), allowMissingColumns=True)
        .select("carried", F.coalesce("spans", F.array()).alias("spans"))
    )


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipSettings
) -> DataFrame:
    frequencies = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_example = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_live"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    joined = salted_join(
        candidates,
        checkpoint_to_shared_folder(frequencies),
        ["secret_hash"],
        spread_by=["row_id"],
    )
    return joined.withColumn("verdict", verdict)


def _candidate_spans(text: Column) -> Column:
    """Return sorted spans from all detectors, dropping generic tokens covered by a base span."""

    def drop_covered(spans: Column) -> Column:
        def filter_spans(reach: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return (span.kind != OWNED_DETECTOR.kind) | (
                    span.end > _previous_offset(reach, i)
                )

            return F.filter(spans, should_keep)

        return let(prefix_scan(spans.end, F.greatest), filter_spans)

    spans = F.concat(*(_match_spans(text, detector) for detector in DETECTORS))
    return let(F.sort_array(spans), drop_covered)


def _match_spans(text: Column, detector: Detector) -> Column:
    """Return one detector's spans. End offsets are cumulative sums of gap and match lengths."""

    def build_span(match: Column) -> Column:
        value, length = match.value, F.length(match.value)
        return F.struct(
            (match.end - length).alias("start"),
            F.lit(DETECTORS.index(detector)).alias("precedence"),
            F.lit(detector.kind).alias("kind"),
            match.end.alias("end"),
            (match.end - F.length(match.whole)).alias("match_start"),
            (match.byte_end - F.octet_length(value)).alias("byte_start"),
            match.byte_end.alias("byte_end"),
            F.sha2(value, 256).alias("secret_hash"),
            _is_likely_secret(value, detector).alias("looks_live"),
        )

    def locate_matches(segments: Column) -> Column:
        return F.arrays_zip(
            F.regexp_extract_all(text, F.lit(detector.pattern), detector.group).alias(
                "value"
            ),
            full_matches.alias("whole"),
            prefix_scan(F.transform(segments, lambda segment: F.length(segment))).alias(
                "end"
            ),
            prefix_scan(
                F.transform(segments, lambda segment: F.octet_length(segment))
            ).alias("byte_end"),
        )

    gaps = F.split(text, detector.pattern)
    full_matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    matches = let(
        F.zip_with(gaps, full_matches, lambda gap, match: F.concat(gap, match)),
        locate_matches,
    )
    valid_matches = F.filter(
        matches, lambda match: F.length(match.value) >= detector.min_length
    )
    spans = F.transform(valid_matches, build_span)
    return F.when(text.rlike(detector.pattern), spans).otherwise(F.array())


def _is_likely_secret(value: Column, detector: Detector) -> Column:
    length = F.length(value)

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character, F.lit(""))) / length
        return acc - let(probability, lambda p: p * F.log2(p))

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    looks_random = (entropy >= MIN_ENTROPY_BITS) & ~value.rlike(PLACEHOLDER_PATTERN)
    if detector == OWNED_DETECTOR:
        return looks_random & (
            count_matches(value, CHARACTER_RUN_PATTERN)
            >= MIN_RUNS_PER_CHARACTER * length
        )
    return looks_random


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with redaction markers.

    Slicing by byte offset costs only the slice length; code point offsets scan from the start.
    """

    def redact(data: Column, reach: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = _previous_offset(reach, i)
            gap = F.substring(data, prev_end + 1, span.byte_start - prev_end).cast(
                "string"
            )
            marker = F.when(span.verdict == LIVE, "[SECRET]").otherwise("[EXAMPLE]")
            return F.when(span.byte_start >= prev_end, F.concat(gap, marker))

        suffix = F.substring(data, F.array_max(reach) + 1, F.length(data)).cast(
            "string"
        )
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    reach = prefix_scan(spans.byte_end, F.greatest)
    return let(
        text.cast("binary"),
        lambda data: let(reach, lambda max_ends: redact(data, max_ends)),
    )


def _previous_offset(reach: Column, index: Column) -> Column:
    return F.coalesce(F.get(reach, index - 1), F.lit(0))
