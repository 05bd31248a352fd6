"""Pack documents into fixed-capacity training sequences with little padding.

Spark tokenises the corpus and builds a histogram of piece lengths, which ``pack_patterns`` turns
into packing patterns with repeat counts. The n-th piece of each length is then assigned to the
n-th slot of that length in the patterns, so pieces are never collected to the driver.
"""

import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.columns import null_to_empty, integer_divide
from touchline.llm.pack_patterns import PackingPattern, count_sequences, plan_patterns
from touchline.llm.text_batches import map_texts, append_columns
from touchline.llm.tokenizing import TokenizerFile, WordCache, make_latin_encoder
from touchline.operators.batches import Batches
from touchline.session import get_parallelism
from touchline.sources.folders import checkpoint_to_shared_folder

CAPACITY = 1024
END_OF_DOCUMENT_ID = 2

PIECE_FIELDS = "piece int, start bigint, length bigint, ids_crc32 bigint"
PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "lead",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    Each document is tokenised and terminated with ``end_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and each later piece fills a
    sequence. Rows contain ``doc_id``, the zero-based ``piece`` index, ``start`` and ``length``
    within the document, ``ids_crc32`` over the token ids as little-endian 32-bit integers, and
    ``ids`` if ``with_ids`` is true.

    Null or empty text yields only ``end_id``. Duplicate rows and rows with null ids are treated as
    separate documents. Extra columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token: {capacity}")
    pieces = _tokenize_into_pieces(
        docs, TokenizerFile.read(tokenizer_path), capacity, end_id, with_ids
    )
    columns = pieces.columns
    pieces = checkpoint_to_shared_folder(
        pieces.withColumn("number", F.monotonically_increasing_id())
    )
    # Salt the ranking window so that pieces of the same length do not all land in one task.
    salt = F.pmod(F.xxhash64("number"), F.lit(get_parallelism(docs.sparkSession)))
    short_pieces = pieces.filter(F.col("length") < capacity).withColumn("lot", salt)
    bucket_counts = checkpoint_to_shared_folder(
        short_pieces.groupBy("length", "lot").count()
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in bucket_counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    patterns = plan_patterns(histogram, capacity)
    num_planned = count_sequences(patterns)

    # A full-length piece is already a complete sequence, so it skips planning and the shuffle.
    placement_cols = {
        "sequence_id": num_planned + F.col("number"),
        "offset": F.lit(0).cast("long"),
    }
    full_pieces = pieces.filter(F.col("length") == capacity).withColumns(placement_cols)
    packed = _assign_to_sequences(
        _rank_within_length(short_pieces, bucket_counts), patterns
    )
    return packed.select(*columns, *placement_cols).union(
        full_pieces.select(*columns, *placement_cols)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            F.flatten("members.ids").alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def _tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: TokenizerFile,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> DataFrame:
    def tokenize_batches(batches: Batches) -> Batches:
        encode = _build_encoder(tokenizer_file)
        end_bytes = array("I", [end_id]).tobytes()
        for batch in batches:
            documents = [
                np.frombuffer(ids + end_bytes, np.int32)
                for ids in encode(batch["text"])
            ]
            pieces = _split_documents(batch.drop_columns("text"), documents, capacity)
            yield pieces if with_ids else pieces.drop_columns("ids")

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    added_schema = f"{PIECE_FIELDS}, ids array<int>" if with_ids else PIECE_FIELDS
    return map_texts(texts, tokenize_batches, added_schema)


def _build_encoder(tokenizer_file: TokenizerFile) -> Callable[[pa.Array], list[bytes]]:
    """Build an encoder from texts to 32-bit token ids, caching per word where that is exact."""
    tokenizer = tokenizer_file.load()

    def encode_text(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    if not tokenizer_file.is_byte_level_bpe:
        return lambda texts: list(map(encode_text, texts.to_pylist()))
    encode_latin = make_latin_encoder(tokenizer)
    apply_bpe = tokenizer.model.tokenize

    def encode_word(word: str) -> bytes:
        if symbols := encode_latin(word):
            return array("I", [token.id for token in apply_bpe(symbols)]).tobytes()
        return encode_text(word)

    cache = WordCache(lambda words: map(encode_word, words))
    return lambda texts: cache.apply(texts).to_pylist()


def _split_documents(
    batch: pa.RecordBatch, documents: Sequence[np.ndarray], capacity: int
) -> pa.RecordBatch:
    pieces = []
    for row_index, ids in enumerate(documents):
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, stop - capacity)
            pieces.append((row_index, piece_index, start, ids[start:stop]))
    row_indices, piece_indices, starts, token_arrays = zip(*pieces, strict=True)
    return append_columns(
        batch.take(np.array(row_indices)),
        piece=np.array(piece_indices, np.int32),
        start=np.array(starts, np.int64),
        length=np.array([len(ids) for ids in token_arrays], np.int64),
        ids_crc32=np.array(
            [zlib.crc32(ids.astype("<u4")) for ids in token_arrays], np.int64
        ),
        ids=pa.array(token_arrays, pa.list_(pa.int32())),
    )


def _rank_within_length(pieces: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, using salt buckets to avoid skew."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    offsets = bucket_counts.select(
        "length", "lot", (running_count - F.col("count")).alias("lot_start")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("number")
    )
    return (
        pieces.withColumn("in_lot", rank_in_bucket)
        .join(offsets, ["length", "lot"])
        .withColumn("rank", F.col("lot_start") + F.col("in_lot") - 1)
    )


def _assign_to_sequences(
    ranked: DataFrame, patterns: Sequence[PackingPattern]
) -> DataFrame:
    runs = np.array(list(_iter_placement_runs(patterns)), np.int64).reshape(
        -1, len(PLACEMENT_FIELDS)
    )
    # Safe to broadcast: the size depends only on the capacity, with a few runs per possible length.
    placements = F.broadcast(
        ranked.sparkSession.createDataFrame(pa.table(list(runs.T), PLACEMENT_FIELDS))
    )
    rank_in_run = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        ranked.join(placements, "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn(
            "sequence_id",
            F.col("first_sequence") + integer_divide(rank_in_run, per_sequence),
        )
        .withColumn(
            "offset", F.col("lead") + rank_in_run % per_sequence * F.col("length")
        )
    )


def _iter_placement_runs(
    patterns: Sequence[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield a ``PLACEMENT_FIELDS`` tuple for each run of equal lengths in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            first_rank = next_rank[length]
            per_sequence = len(list(run))
            next_rank[length] += per_sequence * repeats
            yield length, first_rank, next_rank[
                length
            ] - 1, per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += repeats
