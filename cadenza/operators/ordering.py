"""Sort keys as values, so "first by this order" can be an aggregate.

Struct comparison in Spark puts NULL fields first; these helpers encode the
wanted NULL placement explicitly so ``min(struct(...))`` picks exactly the row a
sorted scan would pick first. An aggregate, unlike a window, is combined on
the map side, so a key holding a third of all rows costs one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last_key(col: Column) -> list[Column]:
    """Struct fields ordering ``col`` ascending with NULLs last."""
    return [col.isNull(), col]


def desc_nulls_last_key(col: Column) -> list[Column]:
    """Struct fields ordering a numeric ``col`` descending with NULLs last."""
    return [col.isNull(), -col.cast("double")]


def first_by(value: Column, order: list[Column]) -> Column:
    """Aggregate: ``value`` from the row that sorts first by ``order``.

    ``order`` lists struct fields (see the helpers above); rows where ``value``
    is NULL are skipped, so this is the first non-NULL value in that order.
    """
    fields = [o.alias(f"o{i}") for i, o in enumerate(order)] + [value.alias("v")]
    return F.min(F.when(value.isNotNull(), F.struct(*fields))).getField("v")
