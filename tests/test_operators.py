"""Test the generic operators against reference implementations, using seeded random data with nulls, ties and skew."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.numbering import add_row_number, rank_descending
from martwright.operators.rows import get_latest_per_key, create_literal_df, repeat_rows
from martwright.operators.temporal import (
    explode_months,
    interval_join,
    build_effective_periods,
    with_end_date,
)
from martwright.operators.versioning import build_scd2_versions
from tests.support import assert_same_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def chance():
    return random.Random(11)


def random_skewed_key(chance):
    return chance.choice(["hot", "hot", "hot", None, "a", "b", "c", "é"])


def random_date(chance):
    narrow_range_date = date(2024, 1, 1) + timedelta(chance.randrange(12))
    wide_range_date = date(2010, 1, 1) + timedelta(chance.randrange(13_000))
    return chance.choice(
        [None, narrow_range_date, narrow_range_date, wide_range_date, wide_range_date]
    )


@pytest.fixture
def events(spark, chance):
    rows = [
        (random_skewed_key(chance), random_date(chance), event_id)
        for event_id in chance.sample(range(1000), 200)
    ]
    return create_literal_df(spark, "key string, start date, id int", rows).repartition(
        3
    )


def test_add_row_number_is_consecutive_in_code_point_order(spark, chance):
    ids = [f"{chance.choice('Zaé😀ｚ')}{i}" for i in range(500)]
    numbered_df = add_row_number(
        create_literal_df(spark, "id string", zip(ids)).repartition(5), ["id"], "key"
    )
    assert dict(numbered_df.collect()) == {
        row_id: position for position, row_id in enumerate(sorted(ids), start=1)
    }


def test_add_row_number_handles_fewer_rows_than_partitions(spark):
    assert add_row_number(spark.range(0), ["id"], "key").collect() == []
    assert collect_sorted(
        add_row_number(spark.range(2), [F.desc("id")], "key"), "id key"
    ) == [(0, 2), (1, 1)]


def test_rank_descending_matches_window_rank(spark, chance):
    rows = [
        (i, random_skewed_key(chance), chance.choice([None, 0, 0, 0, 1, 2, i]))
        for i in range(300)
    ]
    scores_df = create_literal_df(spark, "id int, key string, score int", rows)
    expected_df = scores_df.withColumn(
        "place", F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    )
    assert_same_rows(
        rank_descending(scores_df, ["key"], "score", "place").collect(),
        expected_df.collect(),
    )


def test_get_latest_per_key_takes_all_columns_from_latest_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, None, "null is lowest"),
        ("a", 2, 0, None),
        (None, None, None, "alone"),
    ]
    latest_df = get_latest_per_key(
        create_literal_df(spark, "key string, x int, y int, note string", rows),
        ["key"],
        ["x", "y"],
    )
    assert collect_sorted(latest_df, "key x y note") == [
        (None, None, None, "alone"),
        ("a", 2, 0, None),
    ]


def test_repeat_rows_spans_block_boundaries(spark):
    counts_df = create_literal_df(
        spark, "times bigint", [(0,), (1,), (3,), (7,), (None,)]
    )
    expected = [
        (times, copy_number)
        for times in (1, 3, 7)
        for copy_number in range(1, times + 1)
    ]
    assert (
        collect_sorted(repeat_rows(counts_df, "times", "copy", block=3), "times copy")
        == expected
    )


def test_with_end_date_matches_window_lead(events):
    next_start = F.lead("start").over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("start"), "id")
    )
    expected_df = events.withColumn("end", F.date_sub(next_start, 1))
    assert_same_rows(
        with_end_date(events, "key", "start", "id", "end").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("slice_days", [1, 183, 10_000])
def test_interval_join_matches_latest_event_as_of_fact_date(
    spark, chance, events, slice_days
):
    facts = [(random_skewed_key(chance), random_date(chance)) for _ in range(400)]
    event_rows = events.collect()

    def get_event_id_as_of(key, day):
        candidates = [
            (e.start, e.id)
            for e in event_rows
            if key and day and e.key == key and e.start and e.start <= day
        ]
        return max(candidates)[1] if candidates else None

    facts_df = create_literal_df(spark, "key string, day date", facts)
    joined_df = interval_join(
        facts_df,
        build_effective_periods(events, "key", "start", "id"),
        "key",
        "day",
        slice_days=slice_days,
    )
    assert Counter(joined_df.collect()) == Counter(
        (key, day, get_event_id_as_of(key, day)) for key, day in facts
    )


def test_explode_months_covers_range_and_drops_invalid_ranges(spark):
    ranges = [
        ("over new year", "2023-12-31", "2024-02-01"),
        ("reversed in a month", "2024-05-20", "2024-05-02"),
        ("reversed", "2024-05-01", "2024-04-30"),
        ("open", "2024-05-01", None),
    ]
    ranges_df = create_literal_df(spark, "name string, first date, last date", ranges)
    assert collect_sorted(
        explode_months(ranges_df, F.col("first"), F.col("last"), "month"), "name month"
    ) == [
        ("over new year", "2023-12-01"),
        ("over new year", "2024-01-01"),
        ("over new year", "2024-02-01"),
        ("reversed in a month", "2024-05-01"),
    ]


def test_scd2_versions_match_applying_snapshots_sequentially(spark, chance):
    runs = list(range(1, 9))
    snapshots = {
        run: {
            key: (chance.choice([None, 1, 1, 1]), run)
            for key in chance.sample(range(40), 32)
        }
        for run in runs
    }
    snapshots[5] = {}
    closed, current = [], {}
    for run, snapshot in snapshots.items():
        for key in [
            key
            for key in current
            if key not in snapshot or snapshot[key][0] != current[key][1]
        ]:
            closed.append((key, *current.pop(key), run))
        current |= {
            key: (run, *values)
            for key, values in snapshot.items()
            if key not in current
        }

    snapshot_rows = [
        (key, run, *values)
        for run, snapshot in snapshots.items()
        for key, values in snapshot.items()
    ]
    snapshots_df = create_literal_df(
        spark, "key int, valid_from int, tracked int, untracked int", snapshot_rows
    )
    versions_df = build_scd2_versions(snapshots_df, "key", ["tracked"], F.lit(runs))
    assert_same_rows(
        versions_df.collect(),
        closed + [(key, *version, None) for key, version in current.items()],
    )
