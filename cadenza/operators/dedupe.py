"""Keep one whole row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, key: list[str] | str, order: list[Column]) -> DataFrame:
    """The row of each key that sorts first by ``order``; other rows are dropped.

    Written as ``row_number() == 1`` so Spark plans a partial group limit
    before the shuffle: every task forwards at most one row per key, which
    keeps a key that holds a large share of the rows from landing whole on
    one task. ``order`` must break all ties for the result to be repeatable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = "__rank_in_key"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
