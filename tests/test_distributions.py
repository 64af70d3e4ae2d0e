"""Compare approximate aggregates with exact results, on groups large enough for the sketches to be lossy."""

from bisect import bisect_left, bisect_right

import pytest

from martwright.definitions import with_dependencies
from martwright.reports import distributions, queries
from martwright.sources.reader import Sources
from martwright.sources.staging import Staging
from tests.support import get_data_dir, collect_sorted, records, run_sql, write_exports

CONSULTANT_COUNTS_SQL = """
-- uses: costed_time_log
SELECT unitid, year_month // 100 AS year, coalesce(year_month % 100, 0), count(*), count(DISTINCT consultant_id)
FROM costed_time_log
JOIN project ON projectid = project_id
WHERE consultant_id IS NOT NULL
GROUP BY unitid, year, ROLLUP (year_month % 100)
"""
SORTED_AMOUNTS_SQL = """
-- uses: stage_expenses
SELECT category_name, year_month // 100, list(expense_amount ORDER BY expense_amount)
FROM stage_expenses
WHERE expense_amount IS NOT NULL
GROUP BY ALL
"""


def test_approx_consultant_count_is_exact_for_small_groups(spark, odd_dir):
    _, exact_rows = run_sql(odd_dir, with_dependencies(CONSULTANT_COUNTS_SQL))
    assert set(queries.approx_active_consultants(spark, odd_dir).collect()) == set(
        exact_rows
    )


def test_large_approx_count_is_within_tolerance_and_ignores_duplicates_and_row_order(
    spark, tmp_path
):
    source_dir = write_exports(
        tmp_path,
        project=records("projectid", ["P1"]),
        deliverable=records("deliverableid projectid", ("D1", "P1")),
    )
    entries_df = spark.range(120_000).selectExpr(
        "string(id % 90000) AS consultantid",
        "'D1' AS deliverableid",
        "if(id < 60000, '2024-01-05', '2024-02-05') AS work_date",
    )

    def estimate_counts(time_log_df):
        counts_df = distributions.active_consultants(
            Staging(Sources(spark, source_dir, {"time_log": time_log_df}))
        )
        return dict(collect_sorted(counts_df, "calendar_month active_consultants"))

    baseline = estimate_counts(entries_df)
    assert baseline == pytest.approx({0: 90_000, 1: 60_000, 2: 60_000}, rel=0.03)
    assert estimate_counts(entries_df.union(entries_df).repartition(7)) == baseline


def test_approx_expense_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, odd_dir
):
    for source_dir in (odd_dir, get_data_dir("sf0.1")):
        groups = {
            row[:2]: row[2]
            for row in run_sql(source_dir, with_dependencies(SORTED_AMOUNTS_SQL))[1]
        }
        for category, year, count, *estimates in queries.approx_expense_percentiles(
            spark, source_dir
        ).collect():
            amounts = groups.pop((category, year))
            assert count == len(amounts)
            assert estimates == sorted(estimates)
            rank_tolerance = 0.002 * count + 1
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                min_rank = bisect_left(amounts, estimate) + 1
                max_rank = bisect_right(amounts, estimate)
                assert min_rank <= max_rank
                assert (
                    min_rank - rank_tolerance
                    <= quantile * count
                    <= max_rank + rank_tolerance
                )
        assert not groups
