"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate training example: all earlier turns are its context, and the
loss mask covers only that reply. Examples are split into parts with a bounded number of turns, so
no single row or task holds an entire long conversation. Most examples have one part.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import null_to_empty, integer_divide, prefix_scan
from touchline.operators.ordered import OrderedGroups
from touchline.operators.skew import salted_join

TURNS_PER_PART = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    A marker inside a role or text is escaped by inserting a backslash after its ``<``, in addition
    to any already there. This prevents marker injection and leaves other text unchanged.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = set(astuple(self))
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                f"A template needs three different markers like <name>: {self}"
            )

    def escape(self, text: Column) -> Column:
        """Escape every template marker in ``text``."""
        return F.regexp_replace(text, f"<{self._marker_ahead()}", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, rf"<\\{self._marker_ahead()}", "<")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role, text`` structs, one per turn."""

        def parse_turn(formatted_turn: Column) -> Column:
            content = F.substring_index(formatted_turn, self.closing, 1)
            role, text = (
                F.substring_index(content, self.separator, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        formatted_turns = F.array_remove(
            F.split(formatted, re.escape(self.opening)), ""
        )
        return F.transform(formatted_turns, parse_turn)

    def _marker_ahead(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(marker[1:]) for marker in astuple(self))}))"


DEFAULT_TEMPLATE = ChatTemplate()


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into training examples, one row per part.

    ``example`` is the zero-based index of the example's last turn. Concatenating ``text`` in
    ``part`` order gives the full example. The loss mask covers the code points from ``loss_start``
    to ``loss_end`` (exclusive) of the last part; both are null elsewhere. ``complete`` marks the
    example containing the whole conversation. If the conversation does not end in a reply, that
    example has no mask and contributes no loss.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Extra columns are ignored, and empty input produces empty output.
    """
    numbered = _number_turns(turns).withColumn(
        "part", integer_divide(F.col("place"), turns_per_part)
    )
    numbered = numbered.withColumn("trained", F.col("role") == trained_role)
    parts = _format_parts(numbered, template)
    is_example = F.col("trained") | F.col("complete")

    turn_end = F.col("ends")[F.col("at")]
    loss_end = F.when(F.col("trained"), turn_end - len(template.closing) - 1)
    last_parts = (
        parts.select("*", F.posexplode("turns").alias("at", "turn"))
        .select("conversation", "part", "text", "ends", "at", "turn.*")
        .filter(is_example)
        .select(
            "conversation",
            "place",
            "complete",
            "part",
            F.left("text", turn_end).alias("text"),
            (loss_end - F.length("body")).alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )

    context_keys = numbered.filter(is_example & (F.col("part") > 0)).select(
        "conversation",
        "place",
        "complete",
        F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part"),
    )
    full_parts = parts.filter(F.size("turns") == turns_per_part).drop("turns", "ends")
    context_parts = salted_join(
        context_keys, full_parts, ["conversation", "part"], spread_by=["place"]
    )
    return last_parts.unionByName(context_parts, allowMissingColumns=True).select(
        "conversation.conv_id",
        F.col("place").alias("example"),
        *("part", "text", "loss_start", "loss_end", "complete"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with their source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` characters covered by the loss masks, unescaped and in
    order. ``formatted_chars`` is the total length of all examples. SHA-256 does not support partial
    aggregation, so unlike the expansion, this check collects a conversation's text into one row,
    but only once.
    """

    def concat_ordered(order_col: str, text_col: str) -> Column:
        chunks = F.collect_list(
            F.when(F.col(text_col).isNotNull(), F.struct(order_col, text_col))
        )
        return F.concat_ws("", F.sort_array(chunks)[text_col])

    def serialise_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    start = F.col("loss_start")
    end = F.col("loss_end")
    return (
        examples.withColumn(
            "turns", F.when(F.col("complete"), template.parse(F.col("text")))
        )
        .withColumn("spoken", F.array_join(F.transform("turns", serialise_turn), ""))
        .withColumn(
            "learned", template.unescape(F.substr("text", start + 1, end - start))
        )
        .groupBy("conv_id")
        .agg(
            F.sum(F.array_size("turns")).alias("n_turns"),
            F.sha2(concat_ordered("part", "spoken"), 256).alias("turns_sha256"),
            F.coalesce(F.sum(F.length("learned")), F.lit(0)).alias("loss_chars"),
            F.sha2(concat_ordered("example", "learned"), 256).alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add a zero-based index, ``place``, and flag each conversation's last turn as ``complete``."""
    normalised = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    ordered = OrderedGroups.of(
        normalised, ["conversation"], ["unnumbered", "turn", "role", "text"]
    )
    return (
        ordered.with_running_totals(so_far=F.lit(1))
        .with_next("turn")
        .rows.withColumns({"place": F.col("so_far") - 1, "complete": F.isnull("next")})
    )


def _format_parts(numbered: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's ``turns``, formatted ``text``, and turn end offsets (``ends``)."""

    def format_turn(turn: Column) -> Column:
        opening, separator, closing = map(F.lit, astuple(template))
        return F.concat(opening, turn.role, separator, turn.body, closing, F.lit("\n"))

    role, body = (template.escape(F.col(name)) for name in ("role", "text"))
    turn = F.struct(
        "place", "trained", "complete", role.alias("role"), body.alias("body")
    )
    return (
        numbered.groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("written", F.transform("turns", format_turn))
        .withColumn("text", F.concat_ws("", "written"))
        .withColumn(
            "ends", prefix_scan(F.transform("written", lambda text: F.length(text)))
        )
        .drop("written")
    )
