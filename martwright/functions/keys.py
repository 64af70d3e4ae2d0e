"""Hashed surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*col_names: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined by ``|``, or null if any is null.

    The key depends only on its own row, so it is stable when other rows are inserted or deleted.
    """
    first, *rest = (F.col(name).cast("string") for name in col_names)
    return F.md5(F.concat(first, *(F.concat(F.lit("|"), part) for part in rest)))
