from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martwright.llm.tiles import resolve_components, link_in_tiles
from tests.llm.support import reference_components, table


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_group_is_split_into_small_tiles_comparing_each_pair_once(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    members = [(0 if node < 200 else node // 3, node) for node in range(300)]

    def match_by_last_digit(tile):
        assert len(tile) < 50
        digits = tile["node"] % 10
        return tile.pairs(lambda left, right: digits[left, None] == digits[right])

    linked_df = link_in_tiles(
        table(spark, "group long, node long", members), match_by_last_digit, F.lit(0.1)
    )
    edges = [(i, j) for i, j in combinations(range(200), 2) if i % 10 == j % 10]
    assert dict(linked_df.groupBy("node").sum("links").collect()) == dict.fromkeys(
        range(200), 19
    )
    assert dict(resolve_components(linked_df).collect()) == reference_components(
        range(200), edges
    )


@pytest.mark.parametrize(
    ("load", "blocks"), [(10 / 512, 10), (100 / 512, 24), (256 / 512, 32)]
)
def test_very_large_group_increases_block_size_before_block_count(spark, load, blocks):
    def match_all_pairs(tile):
        return tile.pairs(
            lambda left, right: tile["group"][left, None] == tile["group"][right]
        )

    linked_df = link_in_tiles(
        spark.range(512).selectExpr("0L AS group", "id AS node"),
        match_all_pairs,
        F.lit(load),
    )
    assert linked_df.groupBy("node").agg(F.count("*"), F.sum("links")).drop(
        "node"
    ).distinct().collect() == [(blocks, 511)]
