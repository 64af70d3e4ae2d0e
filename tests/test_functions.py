from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from martwright.functions import dates, measures
from martwright.functions.keys import hash_key
from martwright.operators.rows import create_literal_df


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    # The malformed strings are synthetic test data.
    malformed = [
        None,
        "",
        "TBD",
        "2023-02-29",
        "2024-13-01",
        "0000-00-00",
        "0000-01-01",
        "2024",
        "2024-03",
    ]
    malformed += [
        "2024-3-01",
        " 2024-03-01",
        "2024-03-01 ",
        "2024-03-01\n",
        "2024-03-1T",
        "+2024-03-01",
    ]
    malformed += ["12024-03-01", "２０２４-03-01"]
    assert evaluate(spark, dates.parse_date("x"), malformed) == [None] * len(malformed)
    valid_dates = [date(2024, 2, 29), date(1, 1, 1), date(9999, 12, 31)]
    assert (
        evaluate(spark, dates.parse_date("x"), [day.isoformat() for day in valid_dates])
        == valid_dates
    )


def test_parse_timestamp_is_strict_and_timezone_naive(spark):
    malformed = [
        f"2024-03-01{time}"
        for time in ("", "T10:00:00", " 24:00:00", " 23:59:60", " 10:00:00Z")
    ]
    assert evaluate(spark, dates.parse_timestamp("x"), malformed) == [None] * len(
        malformed
    )
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    assert evaluate(spark, dates.parse_timestamp("x"), [dst_gap_timestamp]) == [
        dst_gap_timestamp
    ]


def test_parse_date_with_formats_uses_first_matching_format(spark):
    parsed_col = dates.parse_date_with_formats("x", ["MM/dd/yyyy", "dd/MM/yyyy"])
    assert evaluate(
        spark,
        parsed_col,
        ["03/04/2024", "13/04/2024", "3/4/2024", "02/30/2024", "03/04/2024 ", None],
    ) == [
        ("MM/dd/yyyy", date(2024, 3, 4)),
        ("dd/MM/yyyy", date(2024, 4, 13)),
        *[None] * 4,
    ]
    with pytest.raises(ValueError, match="format"):
        dates.parse_date_with_formats("x", [])


def test_converts_between_dates_and_date_keys(spark):
    assert evaluate(spark, dates.date_key("x"), ["2024-02-09", None], "date") == [
        20240209,
        None,
    ]
    assert evaluate(spark, dates.date_from_key("x"), [20241231, None], "int") == [
        date(2024, 12, 31),
        None,
    ]


def test_hash_key_concatenates_columns_and_is_null_if_any_is_null(spark):
    df = create_literal_df(
        spark,
        "id string, n bigint, day date",
        [("é", 7, "2024-01-05"), ("a", None, "2024-01-05")],
    )
    keys = df.select(hash_key("id", "n", "day")).collect()
    assert keys == [(md5("é|7|2024-01-05".encode()).hexdigest(),), (None,)]


def test_measures_return_null_for_null_input_or_zero_divisor(spark):
    assert evaluate(spark, measures.clip_at_zero(F.col("x")), [-1, 2, None], "int") == [
        0,
        2,
        None,
    ]
    assert evaluate(
        spark, measures.safe_divide(F.lit(1), "x"), [4, 0, None], "int"
    ) == [0.25, None, None]
    assert evaluate(spark, measures.margin_pct("x", F.lit(150)), [200, 0], "int") == [
        25.0,
        None,
    ]
