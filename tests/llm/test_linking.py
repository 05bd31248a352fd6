from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import rows
from touchline.llm.linking import assign_block_pairs


def collect_block_pairs(spark, cliques, block_rows):
    records = [(0, node, clique) for node, clique in enumerate(cliques)]
    postings_df = spark.createDataFrame(records, "bucket int, node bigint, clique int")
    paired_df = assign_block_pairs(postings_df, ["bucket"], block_rows, "clique")
    return rows(paired_df.select("node", "block", "partner"))


def test_pairs_nodes_from_different_cliques_exactly_once(spark, any_limits):
    cliques = [1] * 30 + [2] * 9 + [None] * 12
    postings = collect_block_pairs(spark, cliques, block_rows=5)
    pair_counts = Counter(
        (left, right)
        for left, block, partner in postings
        for right, *block_pair in postings
        if left < right and block_pair == [partner, block]
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(51), 2) if pair[1] >= 30
    )


@pytest.mark.parametrize(("outsiders", "most_rows"), [(0, 0), (3, 2 * 1000)])
def test_large_clique_is_not_replicated_across_its_own_blocks(
    spark, outsiders, most_rows
):
    assert (
        len(collect_block_pairs(spark, [1] * 1000 + [None] * outsiders, block_rows=5))
        <= most_rows
    )
