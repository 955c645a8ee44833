"""Bronze: raw catalogue lines landed as Parquet, partitioned by decade.

Also the extract-side worklists: which artist names and track ids to send to
the lookup services, and the request batches for the track search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions.numbers import decade_of, finite, parse_decimal, round_to_int
from cadenza.operators.keys import dense_keys


def to_bronze(raw: DataFrame) -> DataFrame:
    """Every raw line unchanged, plus ``decade`` from the year read leniently.

    No row is dropped: an unreadable year gives a NULL decade. The year is
    parsed once and finished in a second projection.
    """
    parsed = raw.select(*schemas.RAW_COLUMNS, parse_decimal("year").alias("__year"))
    decade = decade_of(round_to_int(finite("__year")))
    return parsed.select(*schemas.RAW_COLUMNS, decade.alias("decade"))


def partition_counts(bronze: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL track ids per decade (NULL decade is one row)."""
    return bronze.groupBy("decade").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("track_id").alias("distinct_ids"),
    )


def first_lines(raw: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` lines with the smallest row_index, all 20 source columns."""
    return raw.select(*schemas.RAW_COLUMNS).orderBy("row_index").limit(n)


def artist_worklist(tracks: DataFrame, n: int | None = 200) -> DataFrame:
    """Up to ``n`` distinct raw artist names in code-point order; ``None`` lifts the cap."""
    names = tracks.where(F.col("artist_name").isNotNull()).select("artist_name").distinct()
    names = names.orderBy("artist_name")
    return names if n is None else names.limit(n)


def track_worklist(tracks: DataFrame, n: int | None = 500) -> DataFrame:
    """The first ``n`` non-NULL track ids in id order, repeats kept."""
    ids = tracks.where(F.col("track_id").isNotNull()).select("track_id")
    ids = ids.orderBy("track_id")
    return ids if n is None else ids.limit(n)


def request_batches(worklist: DataFrame, size: int = 40) -> DataFrame:
    """Consecutive batches of ``size`` ids, each joined by ',' in worklist order.

    Positions follow ``track_id`` order (equal ids are interchangeable). Each
    batch collects at most ``size`` ids, so no group grows with the data.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    numbered = dense_keys(worklist, [F.col("track_id")], "position")
    batched = numbered.withColumn("batch", F.floor((F.col("position") - 1) / size).cast("long"))
    in_order = F.array_sort(F.collect_list(F.struct("position", "track_id")))
    return (
        batched.groupBy("batch")
        .agg(in_order.alias("members"))
        .select(
            "batch",
            F.array_join(F.transform("members", lambda m: m["track_id"]), ",").alias("ids"),
            F.size("members").cast("int").alias("n_ids"),
        )
    )


