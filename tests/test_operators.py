"""Generic operators checked against brute force on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators import dense_keys, first_by
from cadenza.operators.ordering import asc_nulls_last_key


def test_dense_keys_ranged_path_equals_global_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    keyed = dense_keys(df.repartition(13), [F.col("k")], "sk", single_task_rows=300)
    got = sorted((r["k"], r["sk"]) for r in keyed.collect())
    want = sorted((r["k"], r["sk"]) for r in df.withColumn(
        "sk", F.row_number().over(Window.orderBy("k"))).collect())
    assert got == want
    assert sorted(sk for _, sk in got) == list(range(1, 5001))


def test_dense_keys_unchanged_by_repartition(spark):
    df = spark.createDataFrame([(x,) for x in ["b", None, "a", "c"]], "k string")
    order = [F.col("k").asc_nulls_last()]
    one = {r["k"]: r["sk"] for r in dense_keys(df, order, "sk").collect()}
    many = {r["k"]: r["sk"] for r in dense_keys(df.repartition(3), order, "sk", single_task_rows=1).collect()}
    assert one == many == {"a": 1, "b": 2, "c": 3, None: 4}


def test_first_by_skips_nulls_and_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("k", None, "b"), ("k", "x", None), ("k", "y", "a"), ("j", None, None)], "g string, v string, o string")
    got = {r["g"]: r["v"] for r in df.groupBy("g").agg(
        first_by(F.col("v"), asc_nulls_last_key(F.col("o"))).alias("v")).collect()}
    assert got == {"k": "y", "j": None}


def test_building_a_worklist_runs_nothing(spark):
    from cadenza.plans.bronze import artist_worklist

    @F.udf("string")
    def fails(_):
        raise AssertionError("evaluated")

    names = spark.range(10).select(fails("id").alias("artist_name"))
    assert artist_worklist(names, 5).columns == ["artist_name"]


def test_lookup_join_spreads_hot_and_missing_keys(spark):
    from cadenza.operators import lookup_join

    key = F.when(F.col("row") % 3 == 0, "hot").when(F.col("row") % 5 == 1, None).otherwise(F.concat(F.lit("k"), F.col("row") % 997))
    big = spark.range(60_000).toDF("row").withColumn("k", key)
    lookup = spark.range(990).select(F.concat(F.lit("k"), "id").alias("k"), F.col("id").alias("v")).union(
        spark.createDataFrame([("hot", -1), (None, -2)], "k string, v long"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for how in ("left", "inner"):
            expected = big.join(lookup, "k", how)
            for limit in (0, 1 << 20):
                got = lookup_join(big, lookup, "k", how, broadcast_bytes=limit, salt_by=["row"])
                assert got.columns == expected.columns
                assert got.exceptAll(expected).isEmpty() and got.count() == expected.count()
        split = lookup_join(big, lookup, "k", broadcast_bytes=0, salt_by=["row"])
        tasks = sorted(r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect())
        assert len(tasks) == 8 and tasks[-1] <= 3 * tasks[4]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
