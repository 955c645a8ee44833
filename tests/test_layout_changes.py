"""Inputs and stored tables whose layout differs from what a session has seen so far."""

from __future__ import annotations

import gzip

from cadenza import jobs, schemas
from cadenza.sources.tables import read_raw_tracks
from tests.builders import raw_lines, warehouse

LINES = [{"track_id": f"id{i:03d}", "year": str(1990 + i % 20)} for i in range(60)]


def test_stream_ingest_reads_a_folder_of_part_files(spark, scratch):
    raw_lines(spark, LINES).repartition(3).write.parquet(f"{scratch}/raw_tracks.parquet")
    streamed = jobs.bronze_stream_ingest(spark, scratch)
    assert sorted(r.track_id for r in streamed.collect()) == [line["track_id"] for line in LINES]


def test_facts_rewritten_with_other_buckets_join_in_an_open_session(spark, scratch):
    wh = warehouse(spark, scratch, LINES, None)
    wh.ensure_built()
    other = spark.newSession()
    assert wh.read_gold("fact_track").count() == 60
    # Another process stores the same facts in more buckets; this session's table is as it was.
    path, table = wh.gold_path("fact_track"), f"{wh.catalog_database}.fact_track"
    rows = other.read.parquet(path).collect()
    facts = other.createDataFrame(rows, other.read.parquet(path).schema)
    old = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"]
    layout = wh.gold_path("_fact_layout")
    buckets = int(old) + 5
    for name in ("fact_track", "fact_track_popularity"):
        where = wh.gold_path(name)
        data = facts if name == "fact_track" else other.createDataFrame(
            other.read.parquet(where).collect(), other.read.parquet(where).schema)
        other.sql("CREATE DATABASE IF NOT EXISTS rewritten")
        (data.repartition(buckets, "track_sk").write.mode("overwrite").bucketBy(buckets, "track_sk")
             .sortBy("track_sk").option("path", where).saveAsTable(f"rewritten.{name}"))
    other.createDataFrame([(buckets,)], "buckets long").write.mode("overwrite").json(layout)
    joined = wh.read_gold("fact_track").join(wh.read_gold("fact_track_popularity").hint("merge"), "track_sk")
    assert joined.count() == 60


def test_csv_columns_are_found_by_name_and_may_be_compressed(spark, scratch):
    columns = ["track_id", *(c for c in schemas.RAW_COLUMNS if c not in ("track_id", "row_index"))]
    path = f"{scratch}/delivery.csv.gz"
    with gzip.open(path, "wt") as out:
        out.write(",".join([*columns, ""]) + "\n" + ",".join([*(f"<{c}>" for c in columns), "12"]) + "\n")
    row = read_raw_tracks(spark, path).first()
    assert row.row_index == 12 and all(row[c] == f"<{c}>" for c in columns)
