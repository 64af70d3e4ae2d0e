import pytest

from martwright.operators.rows import create_literal_df
from martwright.quality.checks import (
    Check,
    accepted_values,
    unique_not_null,
    refers_to,
    run_checks,
)
from tests.support import collect_sorted

CHECKS = [
    *unique_not_null("child", "id"),
    *refers_to("child", "id", "parent"),
    *accepted_values("child", "code", "a", "b"),
]


def collect_check_results(spark, children, parents):
    tables = {
        "child": create_literal_df(spark, "id int, code string", children),
        "parent": create_literal_df(spark, "id bigint", parents),
    }
    return collect_sorted(
        run_checks(tables, CHECKS), "test_name rows_checked failures passed"
    )


def test_counts_failures_per_check_and_nulls_fail_only_not_null(spark):
    children = [(1, "a"), (2, "A"), (2, "A"), (2, ""), (None, None), (None, "b")]
    assert collect_check_results(
        spark, children, parents=[(1,), (1,), (3,), (None,)]
    ) == [
        ("accepted_values", 6, 3, False),
        ("not_null", 6, 2, False),
        ("relationships", 6, 3, False),
        ("unique", 6, 1, False),
    ]


def test_empty_table_passes_all_checks(spark):
    assert [
        row[1:] for row in collect_check_results(spark, children=[], parents=[(1,)])
    ] == [(0, 0, True)] * 4


@pytest.mark.parametrize(
    "extra", [Check("child", "id", "positive"), *accepted_values("child", "code", "c")]
)
def test_rejects_unknown_or_duplicate_check(extra):
    with pytest.raises(ValueError, match="child"):
        run_checks({}, [*CHECKS, extra])
