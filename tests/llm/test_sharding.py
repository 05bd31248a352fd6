import zlib
from collections import Counter, defaultdict

import pytest

from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from touchline.llm import queries
from touchline.llm.sharding import assign_shards, write_shards


def assert_balanced_and_gapless(assignments_df, num_shards, tolerance):
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in rows(assignments_df.select("shard", "slot", "size")):
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    mean_size = shard_sizes.total() / num_shards
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance * mean_size
        for shard in range(num_shards)
    )


def test_query_balances_bytes_and_colocates_duplicates(spark, medium_dir):
    assignments_df = queries.sharding(spark, medium_dir)
    assert_balanced_and_gapless(assignments_df, 16, tolerance=0.05)
    assert set(rows(assignments_df.select("law", "grown_shard"))) == {("bytes", None)}
    text_shards = set(rows(assignments_df.select("text_crc32", "size", "shard")))
    assert len(text_shards) == len({row[:2] for row in text_shards})


def test_ranges_skewed_by_duplicate_texts_and_rows_are_split(spark):
    unique_texts = [(i, generate_prose(5 + i % 30, i)) for i in range(600)]
    duplicate_texts = [(1000 + i, generate_prose(20, "text")) for i in range(600)]
    docs_df = documents(
        spark,
        [*unique_texts, *duplicate_texts, *[(None, generate_prose(20, "row"))] * 600],
    )
    assignments_df = assign_shards(docs_df, shards=8, ranges_per_shard=64)
    assert assignments_df.count() == 1800
    assert_balanced_and_gapless(assignments_df, 8, tolerance=0.05)


def test_edge_case_rows_are_assigned_independently_of_partitioning(spark):
    records = with_edge_case_rows(
        [generate_prose(100_000, 1), *(generate_prose(30, seed) for seed in range(40))]
    )
    docs_df = with_conflicting_columns(documents(spark, records))
    assignments = rows(assign_shards(docs_df))
    encoded_records = [(doc_id, (text or "").encode()) for doc_id, text in records]
    expected = Counter(
        (doc_id, zlib.crc32(text_bytes), len(text_bytes) + 1)
        for doc_id, text_bytes in encoded_records
    )
    assert Counter(row[:3] for row in assignments) == expected
    assert len({row[3:] for row in assignments}) == len(records)
    assert rows(assign_shards(docs_df.repartition(5))) == assignments


def test_write_shards_preserves_all_rows(spark, tmp_path):
    records = with_edge_case_rows(generate_prose(30, seed) for seed in range(40))
    docs_df = with_conflicting_columns(documents(spark, records))
    path = str(tmp_path / "shards")
    write_shards(docs_df, path, shards=3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert rows(spark.read.parquet(path).select("row.*")) == rows(docs_df)
    with pytest.raises(FileExistsError):
        write_shards(docs_df, path)


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_empty_or_single_row_input(spark, records):
    assert assign_shards(documents(spark, records)).count() == len(records)
