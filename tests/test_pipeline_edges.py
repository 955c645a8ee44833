"""Edge cases of the layers and gates, on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.plans import analytics, quality
from cadenza.plans.quality import QualityGateError
from tests.builders import warehouse


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_dedupe_keeps_most_popular_line(spark, scratch):
    lines = [
        {"track_id": "a", "popularity": "10"},
        {"track_id": "a", "popularity": "80", "track_name": "winner"},
        {"track_id": "a", "popularity": None},
        {"track_id": "b", "popularity": None, "track_name": "only"},
        {"track_id": "c", "popularity": "5", "track_name": "zeta"},
        {"track_id": "c", "popularity": "5", "track_name": "alpha"},
        {"track_id": "c", "popularity": " 5.0 ", "track_name": "alpha"},
        {"track_id": None, "popularity": "99"},
        {"track_id": "", "popularity": "1"},
    ]
    wh = warehouse(spark, scratch, lines, origins=None)
    wh.ingest_bronze()
    wh.build_silver()
    silver = _by(wh.read_silver().collect(), "track_id")
    assert set(silver) == {"a", "b", "c", ""}
    assert silver["a"]["track_name"] == "winner" and silver["a"]["popularity"] == 80
    assert silver["b"]["track_name"] == "only" and silver["b"]["popularity"] is None
    assert silver["c"]["track_name"] == "alpha"


def test_years_and_decades_keep_every_row(spark, scratch):
    lines = [{"track_id": "1", "year": "1999"}, {"track_id": "2", "year": "2000"},
             {"track_id": "3", "year": "n/a"}, {"track_id": "4", "year": "0"}]
    wh = warehouse(spark, scratch, lines, origins=None)
    assert wh.ingest_bronze() == 4
    decades = {r["track_id"]: r["decade"] for r in wh.read_bronze().collect()}
    assert decades == {"1": 1990, "2": 2000, "3": None, "4": 0}


def test_silver_gate_reports_then_fails(spark, scratch):
    wh = warehouse(spark, scratch, [{"track_id": "x"}], origins=None)
    matched = wh.matched()
    broken = matched.unionByName(matched).unionByName(matched.withColumn("track_id", F.lit(None).cast("string")))
    report = quality.silver_quality_report(broken).first()
    assert report["duplicate_ids"] == 2 and report["null_track_id"] == 1 and not report["passed"]
    with pytest.raises(QualityGateError, match="NULL track_id"):
        quality.check_silver_gate(report)


def test_range_violations_count_rows(spark):
    rows = [("a", 50, 1.5, -0.1, 0.5, 0.5), ("b", 101, 0.0, 1.0, None, 0.2), ("c", None, 0.3, 0.3, 0.3, 0.3)]
    df = spark.createDataFrame(rows, "track_id string, popularity int, danceability double, energy double, "
                                     "valence double, acousticness double").select(
        "*", F.lit("x").alias("genre"), F.lit(2000).alias("year"), F.lit(None).cast("string").alias("country"))
    report = quality.silver_quality_report(df).first()
    assert report["unit_violations"] == 1 and report["popularity_violations"] == 1
    assert report["contract_failures"] == 2
    broken = {r["track_id"]: r["broken"] for r in quality.contract_violations(df).collect()}
    assert broken == {"a": ["danceability", "energy"], "b": ["popularity"]}


def test_load_gate_fails_on_orphans(spark, scratch):
    wh = warehouse(spark, scratch, [{"track_id": "x", "genre": "a"}, {"track_id": "y", "genre": "b"}],
                   origins=None)
    gold = wh.gold_tables()
    gold["dim_genre"] = gold["dim_genre"].where(F.col("genre_name") == "a")
    report = quality.gold_load_report(gold).first()
    assert report["orphan_genre"] == 1 and not report["passed"]
    with pytest.raises(QualityGateError, match="orphan_genre=1"):
        quality.check_load_gate(report)


def test_analytics_edges(spark, scratch):
    lines = []
    for i in range(30):
        lines.append({"track_id": f"p{i}", "artist_name": "Thirty", "popularity": str(i), "energy": "0.7",
                      "danceability": None if i % 3 == 0 else str(i / 30)})
    for i in range(29):
        lines.append({"track_id": f"q{i}", "artist_name": "TwentyNine", "popularity": str(i), "energy": "0.7",
                      "danceability": None})
    origins = [{"artist_name": "Thirty", "country": "AA"}, {"artist_name": "TwentyNine", "country": "BB"}]
    wh = warehouse(spark, scratch, lines, origins)
    gold = wh.gold_tables()
    corr = {r["feature"]: r["correlation"] for r in analytics.feature_popularity_correlations(gold).collect()}
    assert "energy" not in corr and corr["danceability"] == pytest.approx(1.0)
    sig = analytics.country_feature_signature(gold, "danceability", top=5).collect()
    assert [(r["country_code"], r["n"]) for r in sig] == [("AA", 30)]
    normal = analytics.genre_profile_normalized(gold).collect()
    assert normal[0]["energy"] is None


def test_request_batches(spark):
    from cadenza.plans.bronze import request_batches

    ids = spark.createDataFrame([(f"id{i:03d}",) for i in range(81)], "track_id string")
    rows = request_batches(ids, 40).orderBy("batch").collect()
    assert [r["n_ids"] for r in rows] == [40, 40, 1]
    assert rows[0]["ids"].split(",") == [f"id{i:03d}" for i in range(40)]
    assert rows[2]["ids"] == "id080"


def test_facts_join_without_a_shuffle_after_redeclaring(spark, scratch):
    lines = [{"track_id": f"t{i}", "genre": f"g{i % 3}"} for i in range(50)]
    wh = warehouse(spark, scratch, lines, origins=None)
    gold = wh.gold_tables()
    before = sorted(map(tuple, analytics.with_popularity(gold, "danceability").collect()))
    spark.sql(f"DROP TABLE {wh.catalog_database}.fact_track")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = analytics.with_popularity(wh.read_gold_tables(), "danceability")
        after = sorted(map(tuple, joined.collect()))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert before == after
    assert "ShuffleQueryStage" not in plan and "Bucketed: true" in plan


def test_blank_keys_can_be_null(spark, scratch):
    from cadenza.plans import silver as silver_plan

    lines = [{"track_id": "x", "artist_name": "!!!"}, {"track_id": "y", "artist_name": "宇多田"},
             {"track_id": "z", "artist_name": "Name"}]
    wh = warehouse(spark, scratch, lines, origins=None)
    wh.ingest_bronze()
    keys = {r["track_id"]: r["artist_key"] for r in silver_plan.clean_tracks(wh.read_bronze()).collect()}
    assert keys == {"x": "", "y": "", "z": "name"}
    nulls = {r["track_id"]: r["artist_key"] for r in
             silver_plan.clean_tracks(wh.read_bronze(), blank_as_null=True).collect()}
    assert nulls == {"x": None, "y": None, "z": "name"}


def test_contract_schema_check(spark, scratch):
    wh = warehouse(spark, scratch, [{"track_id": "x"}], origins=None)
    matched = wh.matched()
    assert quality.contract_schema_problems(matched) == []
    broken = matched.withColumn("popularity", F.col("popularity").cast("string")).drop("genre")
    assert quality.contract_schema_problems(broken) == ["popularity: string, expected int", "genre: missing"]
