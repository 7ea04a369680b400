"""Joins on keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many keys at most hold more than this share of all rows each.
FREQUENT_KEYS = 1000


def join_on_counted(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """``rows`` whose ``on`` columns are among ``keys``, with the other columns of ``keys``.

    ``keys`` has each key once and in ``n`` how many of the ``total`` rows it has. Frequent keys,
    of which there can only be ``FREQUENT_KEYS``, are sent to the rows; only the rest is shuffled.
    """
    often = F.col("n") > total / FREQUENT_KEYS
    frequent = F.broadcast(keys.where(often))
    return rows.join(frequent, on).unionByName(rows.join(F.broadcast(keys.where(often).select(on)), on, "left_anti").join(keys.where(~often), on))
