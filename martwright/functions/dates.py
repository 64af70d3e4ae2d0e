"""Date parsing and calendar key expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def _parse_strict(col_name: str, pattern: str, data_type: str) -> Column:
    # Casting is much cheaper than format parsing but also accepts '2024-1-5 x', so validate with a regex first.
    return F.expr(
        rf"if(`{col_name}` RLIKE r'^{pattern}\z', try_cast(`{col_name}` AS {data_type}), NULL)"
    )


def parse_date(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string. Return null for other formats and invalid dates."""
    return _parse_strict(col_name, _DATE_PATTERN, "date")


def parse_timestamp(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, or return null if it is invalid."""
    return _parse_strict(col_name, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_month(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM`` string as a ``yyyyMM`` integer, or return null if it is invalid."""
    return F.when(
        F.col(col_name).rlike(r"^(?!0000)\d{4}-(0[1-9]|1[0-2])\z"),
        F.translate(col_name, "-", "").cast("int"),
    )


def parse_date_with_formats(col_name: str, formats: Sequence[str]) -> Column:
    """Return ``struct(date_format, day)`` for the first format that matches the whole string, or null if none does."""
    if not formats:
        raise ValueError("At least one date format is needed")
    candidates = []
    for pattern in formats:
        parsed_date = F.try_to_date(col_name, pattern)
        is_match = (F.date_format(parsed_date, pattern) == F.col(col_name)) & F.year(
            parsed_date
        ).between(1, 9999)
        candidates.append(
            F.when(
                is_match,
                F.struct(F.lit(pattern).alias("date_format"), parsed_date.alias("day")),
            )
        )
    return F.coalesce(*candidates)


def year_month(date_col: Column | str) -> Column:
    """Return the date's month as a ``yyyyMM`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return year_month(date_col) * 100 + F.dayofmonth(date_col)


def date_keys(*col_names: str) -> list[Column]:
    """Return a ``<name>_key`` column for each date column."""
    return [date_key(name).alias(f"{name}_key") for name in col_names]


def date_from_key(col_name: str) -> Column:
    """Convert a ``yyyyMMdd`` key to a date."""
    key = F.col(col_name)
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)
