"""Approximate aggregates, the genre classifier and the streaming ingest."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cadenza.plans import analytics
from cadenza.sources.sinks import write_parquet


@pytest.fixture(scope="module")
def gold(spark, data_root):
    from cadenza.plans.warehouse import Warehouse

    return Warehouse.for_source(spark, f"{data_root}/sf0.01").gold_tables()


def test_quantiles_within_rank_error(gold):
    approx = {r["genre_name"]: r for r in analytics.popularity_quantiles_by_genre(gold).collect()}
    pairs = analytics.with_popularity(gold, "genre_sk").where(F.col("spotify_popularity").isNotNull())
    exact = pairs.join(gold["dim_genre"], "genre_sk").groupBy("genre_name").agg(
        F.sort_array(F.collect_list("spotify_popularity")).alias("vals")).collect()
    assert len(exact) == len(approx)
    for row in exact:
        vals, n = row["vals"], len(row["vals"])
        got = approx[row["genre_name"]]
        assert got["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        assert got["p25"] <= got["p50"] <= got["p75"] <= got["p90"]


def test_distinct_artists_within_five_percent(gold):
    approx = {r["year"]: r for r in analytics.distinct_artists_by_year_approx(gold).collect()}
    exact = gold["fact_track"].join(gold["dim_time"], "time_sk").groupBy("year").agg(
        F.count(F.lit(1)).alias("tracks"), F.count_distinct("artist_sk").alias("artists")).collect()
    for row in exact:
        got = approx[row["year"]]
        assert got["tracks"] == row["tracks"]
        assert abs(got["artists"] - row["artists"]) <= 0.05 * row["artists"]


def test_scatter_sample_is_unbiased(gold):
    pairs = analytics.track_popularity_pairs(gold)
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.stddev_pop("x").alias("sx"),
                      F.avg("y").alias("my"), F.stddev_pop("y").alias("sy")).first()
    sample = analytics.popularity_scatter_sample(gold, n=1000, seed=5).collect()
    assert len(sample) == min(1000, stats["n"])
    xs, ys = np.array([r["x"] for r in sample]), np.array([r["y"] for r in sample])
    assert abs(xs.mean() - stats["mx"]) <= 4 * stats["sx"] / math.sqrt(len(xs))
    assert abs(ys.mean() - stats["my"]) <= 4 * stats["sy"] / math.sqrt(len(ys))
