"""Dense surrogate keys: 1..N in the order of a natural key, with no gaps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.workspace import ensure_checkpoint_dir

# Above this many rows the numbering no longer runs in a single task.
SINGLE_TASK_ROWS = 1_000_000
# Bit position of the partition index inside monotonically_increasing_id().
_PARTITION_SHIFT = 33


def dense_keys(
    df: DataFrame,
    order: list[Column],
    name: str,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order of the rows.

    A small input (at most ``single_task_rows`` rows, counted first) is
    numbered by one ordered window. A larger one is range-partitioned on the
    order and sorted within partitions, then checkpointed so partition
    contents stay fixed; each row's key is its position in its partition plus
    the rows of all earlier partitions. Only one count per partition reaches
    the broadcast side of the final join, so nothing grows with the data in a
    single task.
    """
    n = df.count()
    if n <= single_task_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))

    ensure_checkpoint_dir(df.sparkSession)
    parts = math.ceil(n / single_task_rows)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    placed = ranged.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("__part").count()
        .select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    )
    position = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), _PARTITION_SHIFT)
    return (
        placed.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + position + 1).cast("long"))
        .drop("__part", "__mid", "__offset")
    )
