"""Range-partition documents into shards of nearly equal byte size using sampled splitters.

Rows are ordered by a three-part key: text hash, id hash and unique row id. Quantiles of a
size-weighted sample divide the key space into many small ranges. Exact range sizes are then
computed, oversized ranges are resampled and split, and consecutive ranges are grouped into shards.
Only the sample and one row of statistics per range are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.columns import constant_array, null_to_empty
from touchline.llm.rows import row_struct
from touchline.sources.folders import checkpoint_to_shared_folder, require_path_absent

DEFAULT_NUM_SHARDS = 16
RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of its target byte size.
MAX_RANGE_SIZE_FACTOR = 2
# Duplicate texts share a shard unless they exceed both this fraction of it and the largest row.
MAX_GROUP_SHARE = 0.05
HASH_DIGITS = 16
# Sorts after every hex digit, so appending it to a prefix bounds all keys with that prefix.
UPPER_BOUND_SUFFIX = "~"


@dataclass(frozen=True)
class KeyRange:
    """Statistics for the keys between two adjacent splitters."""

    number: int
    rows: int
    size: int
    largest_row: int
    low: str
    high: str

    @property
    def cut_digits(self) -> int:
        """Return the shortest hash-aligned prefix length at which keys differ, or 0 if none do."""
        lengths = range(HASH_DIGITS, len(self.low) + 1, HASH_DIGITS)
        return next(
            (digits for digits in lengths if self.low[:digits] != self.high[:digits]), 0
        )


def assign_shards(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``text_crc32``, ``size``, ``shard`` and ``slot`` for each input row.

    ``size`` is the text's UTF-8 byte length plus 1, with null text treated as empty. Slots are
    zero-based within each shard. Shard sizes deviate from the mean by at most 5% or the size of
    the largest row. Null ids and duplicate rows are assigned slots normally. Extra columns are
    ignored, and empty input returns an empty result.
    """
    checksum = F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    sharded = _with_shard_and_slot(
        docs, F.struct("doc_id", checksum), shards, ranges_per_shard
    )
    return sharded.select("carried.*", "size", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = DEFAULT_NUM_SHARDS,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> None:
    """Write ``slot`` and the full ``row`` to a new Parquet dataset partitioned by ``shard``.

    Text is shuffled once, by range, so each shard is written by many tasks.
    """
    require_path_absent(docs.sparkSession, path)
    sharded = _with_shard_and_slot(docs, row_struct(), shards, ranges_per_shard)
    rows = sharded.select("shard", "slot", F.col("carried").alias("row"))
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_shard_and_slot(
    docs: DataFrame, passthrough: Column, shards: int, ranges_per_shard: int
) -> DataFrame:
    if min(shards, ranges_per_shard) < 1:
        raise ValueError("There must be at least one shard, of at least one range.")
    text = null_to_empty("text")
    key_parts = F.xxhash64(text), F.xxhash64("doc_id"), F.monotonically_increasing_id()
    key = F.concat(*(F.lpad(F.hex(part), HASH_DIGITS, "0") for part in key_parts))
    size = F.octet_length(text).cast("long") + 1
    rows = checkpoint_to_shared_folder(
        docs.select(passthrough.alias("carried"), key.alias("key"), size.alias("size"))
    )

    splitters, ranges = _split(rows.drop("carried"), shards, ranges_per_shard)
    shard_ids, slot_offsets = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, shards
    )
    range_id = F.col("range")
    rank_in_range = F.row_number().over(Window.partitionBy(range_id).orderBy("key")) - 1
    return (
        _with_range(rows, splitters)
        .withColumn("shard", constant_array(shard_ids, "int")[range_id])
        .withColumn(
            "slot", constant_array(slot_offsets, "bigint")[range_id] + rank_in_range
        )
    )


def _split(
    keys: DataFrame, shards: int, ranges_per_shard: int
) -> tuple[list[str], list[KeyRange]]:
    """Split until no splittable range is oversized, and return the splitters and ranges."""
    splitters = []
    ranges = _collect_range_stats(keys, splitters)
    if not ranges:
        return splitters, ranges
    shard_size = ranges[0].size / shards
    range_size = shard_size / ranges_per_shard
    group_limit = max(MAX_GROUP_SHARE * shard_size, ranges[0].largest_row)

    def is_oversized(key_range: KeyRange) -> bool:
        limit = (
            MAX_RANGE_SIZE_FACTOR * range_size
            if key_range.cut_digits == HASH_DIGITS
            else group_limit
        )
        return key_range.cut_digits > 0 and key_range.size > limit

    while oversized := list(filter(is_oversized, ranges)):
        sample = _sample(keys, splitters, oversized, range_size / SAMPLES_PER_RANGE)
        # Splitting off the last key guarantees progress regardless of which keys were sampled.
        last_keys = (key_range.high[: key_range.cut_digits] for key_range in oversized)
        splitters = sorted(
            {*splitters, *_select_splitters(sample, range_size), *last_keys}
        )
        ranges = _collect_range_stats(keys, splitters)
    return splitters, ranges


def _with_range(df: DataFrame, splitters: Sequence[str]) -> DataFrame:
    """Add ``range``, the number of splitters at or below the row's key, using binary search."""
    splitter_array = constant_array(splitters, "string")
    strides = (1 << bit for bit in reversed(range(len(splitters).bit_length())))

    def advance(position: Column, stride: Column) -> Column:
        can_advance = F.get(splitter_array, position + stride - 1) <= F.col("key")
        return F.when(can_advance, position + stride).otherwise(position)

    return df.withColumn(
        "range", F.aggregate(constant_array(strides, "int"), F.lit(0), advance)
    )


def _collect_range_stats(keys: DataFrame, splitters: Sequence[str]) -> list[KeyRange]:
    aggregates = F.count("*"), F.sum("size"), F.max("size"), F.min("key"), F.max("key")
    range_stats = _with_range(keys, splitters).groupBy("range").agg(*aggregates)
    return [KeyRange(*row) for row in sorted(range_stats.collect())]


def _sample(
    keys: DataFrame,
    splitters: Sequence[str],
    oversized: Sequence[KeyRange],
    bytes_per_sample: float,
) -> list[tuple[int, str, float]]:
    """Sample about one key per ``bytes_per_sample`` from oversized ranges, with its byte weight."""
    prefix_lengths = [0] * (len(splitters) + 1)
    for key_range in oversized:
        prefix_lengths[key_range.number] = key_range.cut_digits
    digits = constant_array(prefix_lengths, "int")[F.col("range")]
    candidates = (
        _with_range(keys, splitters)
        .filter(digits > 0)
        .withColumn("cut", F.left("key", digits))
    )
    if splitters:
        # A range may still be oversized due to one hot key. Aggregating ensures it is sampled.
        candidates = candidates.groupBy("range", "cut").agg(F.sum("size").alias("size"))
        sample_key = F.col("cut")
    else:
        sample_key = F.left("key", F.lit(2 * HASH_DIGITS))
    uniform_draw = F.xxhash64(sample_key, F.lit(len(splitters))) / 2.0**64 + 0.5
    sampled = candidates.filter(uniform_draw * bytes_per_sample < F.col("size"))
    weight = F.greatest("size", F.lit(round(bytes_per_sample)))
    return sorted(sampled.groupBy("range", "cut").agg(F.sum(weight)).collect())


def _select_splitters(
    sample: Sequence[tuple[int, str, float]], range_size: float
) -> Iterator[str]:
    for _, range_sample in groupby(sample, key=lambda row: row[0]):
        running_size = 0
        for _, key, size in range_sample:
            running_size += size
            if size >= range_size:
                yield key
            if running_size >= range_size:
                yield key + UPPER_BOUND_SUFFIX
                running_size = 0


def _assign_ranges_to_shards(
    ranges: Sequence[KeyRange], count: int, shards: int
) -> tuple[list[int], list[int]]:
    """Return shard ids and starting slots, both indexed by range number.

    Each range is assigned to the shard that contains its byte midpoint.
    """
    shard_ids = [0] * count
    slot_offsets = [0] * count
    shard_row_counts = [0] * shards
    total_size = sum(key_range.size for key_range in ranges)
    byte_offset = 0
    for key_range in ranges:
        shard = (2 * byte_offset + key_range.size) * shards // (2 * total_size)
        shard_ids[key_range.number], slot_offsets[key_range.number] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += key_range.rows
        byte_offset += key_range.size
    return shard_ids, slot_offsets
