"""Stored layers are reused only for the same files and load date, and views stay where they were published."""

from __future__ import annotations

import datetime
import os

from cadenza import jobs
from cadenza.plans import silver
from cadenza.sources import sinks
from cadenza.sources.sinks import write_parquet
from tests.builders import origin_rows, raw_lines


def source(spark, folder: str, ids: list[str]) -> str:
    write_parquet(raw_lines(spark, [{"track_id": i} for i in ids]).repartition(3), f"{folder}/raw_tracks.parquet")
    write_parquet(origin_rows(spark, [{"artist_name": "Some Artist", "country": "DE"}]), f"{folder}/artist_origins.parquet")
    return folder


def test_replaced_part_file_and_load_date_change_the_result(spark, scratch):
    folder = source(spark, f"{scratch}/a", ["x", "y"])
    day = datetime.date(2020, 2, 29)
    rows = jobs.fact_track_popularity(spark, folder, day).collect()
    assert [(r["track_sk"], r["snapshot_date"]) for r in sorted(rows)] == [("x", day), ("y", day)]
    today = spark.sql("SELECT current_date()").first()[0]
    assert {r["snapshot_date"] for r in jobs.fact_track_popularity(spark, folder).collect()} == {today}

    other = source(spark, f"{scratch}/b", ["z"])
    table = f"{folder}/raw_tracks.parquet"
    new = next(f for f in os.listdir(f"{other}/raw_tracks.parquet") if f.endswith(".parquet"))
    old = next(f for f in sorted(os.listdir(table)) if f.endswith(".parquet"))
    with open(f"{other}/raw_tracks.parquet/{new}", "rb") as given, open(f"{table}/{old}", "wb") as part:
        part.write(given.read())
    checksum = f"{table}/.{old}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    assert "z" in {r["track_sk"] for r in jobs.fact_track_popularity(spark, folder, day).collect()}


def test_views_survive_reading_another_source(spark, scratch):
    mine, other = source(spark, f"{scratch}/a", ["x", "y"]), source(spark, f"{scratch}/b", ["z"])
    jobs.build_gold_star_schema(spark, mine).collect()
    jobs.catalogue_overview(spark, other).collect()
    assert spark.table("fact_track").count() == 2 and spark.table("dim_genre").count() == 1


def test_chosen_features_of_the_yearly_means(spark, scratch):
    folder = source(spark, f"{scratch}/a", ["x"])
    assert jobs.yearly_feature_means(spark, folder, features=["tempo"]).columns == ["year", "tempo"]
    assert [r["feature"] for r in jobs.yearly_feature_means_long(spark, folder, features=["tempo"]).collect()] == ["tempo"]


def test_folders_are_written_in_files_that_readers_can_share_out(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    sinks.write_parquet(spark.range(100).selectExpr("id", "id % 2 part").coalesce(1), scratch, ["part"])
    stored = spark.read.parquet(scratch)
    assert stored.count() == 100 and len(stored.inputFiles()) == 10
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_artist_keys_are_made_after_lines_are_chosen(spark):
    bronze = raw_lines(spark, [{"track_id": "a", "artist_name": "One", "year": "1999"}] * 2)
    tracks = silver.clean_tracks(bronze)
    plan = tracks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("translate(") < plan.index("Window")
    assert [(r.artist_key, r.decade) for r in tracks.collect()] == [("one", 1990)]
