"""Joins of a large table with a side whose size is checked first.

A broadcast join ships the small side to every executor and leaves the
large side where it is: no shuffle of the large side at all. That is only
safe when the small side is known to be small, so its rows are counted
first (the count stops at the bound) and the broadcast hint is given only
under the bound; beyond it the join is left to Spark, which shuffles both
sides and lets adaptive execution split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor. The sides joined here
# are a few narrow columns (ids, a language tag, a count), well under 100
# bytes a row, so the bound keeps a broadcast below a few tens of MB.
BROADCAST_MAX_ROWS = 500_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counting stops at the
    bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_checked(
    large: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when its row
    count is within ``max_rows``."""
    side = F.broadcast(small) if is_small(small, max_rows) else small
    return large.join(side, on, how)


# Keys that many rows share are joined apart from the rest, this many at a time.
POPULAR_KEYS = 1000


def join_popular(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per value of ``on``.

    The ``POPULAR_KEYS`` values that most rows share go to where the rows are, so
    no task gathers all rows of a popular value. The others, at most one in a
    thousand rows each, are shuffled.
    """
    popular = rows.groupBy(on).count().orderBy(F.desc("count"), on).limit(POPULAR_KEYS)
    known = F.broadcast(table.join(F.broadcast(popular.select(on)), on, "left_semi"))
    popular_keys = F.broadcast(popular.select(on))
    others = rows.join(popular_keys, on, "left_anti").join(table, on)
    return rows.join(known, on).unionByName(others)
