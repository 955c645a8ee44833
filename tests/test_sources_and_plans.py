"""Sources, sinks and the shape of the physical plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadenza import jobs, schemas
from cadenza.plans import analytics, silver
from cadenza.plans.warehouse import Warehouse
from cadenza.sources import read_artist_origins, read_csv_back, read_raw_tracks, write_csv
from tests.builders import raw_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_source_keeps_awkward_titles(spark, scratch):
    # Made-up titles with a comma, doubled quotes, a line break and surrounding spaces.
    lines = [{"track_id": "a", "track_name": 'Hello, "World"\nPart 2'},
             {"track_id": "b", "track_name": "  padded  ", "genre": ""},
             {"track_id": "c", "track_name": None}]
    raw = raw_lines(spark, lines)
    write_csv(raw, f"{scratch}/csv", single_file=True)
    back = read_csv_back(spark, f"{scratch}/csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    wh = Warehouse(spark, root=f"{scratch}/wh", raw_tracks=f"{scratch}/csv", raw_format="csv")
    assert wh.ingest_bronze() == 3
    titles = {r["track_id"]: r["track_name"] for r in wh.read_bronze().collect()}
    assert titles["a"] == 'Hello, "World"\nPart 2' and titles["b"] == "  padded  " and titles["c"] is None


def test_optional_origins_missing_or_empty(spark, scratch):
    assert read_artist_origins(spark, f"{scratch}/nothing-here.jsonl").count() == 0
    open(f"{scratch}/empty.jsonl", "w").close()
    empty = read_artist_origins(spark, f"{scratch}/empty.jsonl")
    assert empty.count() == 0 and empty.schema == schemas.ARTIST_ORIGINS


def test_no_python_on_the_data_path(spark, data_root):
    import inspect

    folder = f"{data_root}/sf0.001"
    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if not n.startswith("_") and f.__module__ == jobs.__name__]
    assert len(names) >= 70
    names.remove("similar_tracks")  # Spark has no nearest-neighbour search; its distances are computed in numpy.
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_group_limits_run_before_the_shuffle(spark, data_root):
    wh = Warehouse.for_source(spark, f"{data_root}/sf0.001")
    dedupe = _plan(silver.clean_tracks(wh.bronze()))
    assert "WindowGroupLimit" in dedupe and "Partial" in dedupe
    top = _plan(analytics.top_tracks_per_genre(wh.gold_tables()))
    assert "WindowGroupLimit" in top and "Partial" in top


def test_scans_prune_columns_and_push_filters(spark, data_root):
    raw = read_raw_tracks(spark, f"{data_root}/sf0.001/raw_tracks.parquet")
    plan = _plan(raw.where(F.col("track_id").isNotNull()).select("track_id", "genre"))
    assert "PushedFilters: [IsNotNull(track_id)]" in plan
    assert "ReadSchema: struct<track_id:string,genre:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = read_raw_tracks(spark, f"{data_root}/odd/raw_tracks.parquet")
    from cadenza.plans.bronze import to_bronze

    one = silver.clean_tracks(to_bronze(raw).coalesce(1)).collect()
    many = silver.clean_tracks(to_bronze(raw).repartition(11)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_writing_jobs_leave_the_shared_warehouse_alone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    shared = Warehouse.for_source(spark, folder)
    shared.ensure_built()
    marker = f"{shared.silver_path}/_SUCCESS"
    stamp = os.stat(marker).st_mtime_ns
    rebuilt = jobs.clean_tracks_silver(spark, folder)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, shared.read_silver().collect()), key=str)
    report = jobs.load_stage(spark, folder).first()
    assert report["passed"] and report["fact_track_rows"] == shared.read_matched().count()
    assert os.stat(marker).st_mtime_ns == stamp


def test_surrogate_keys_are_one_to_n(spark, data_root):
    gold = Warehouse.for_source(spark, f"{data_root}/odd").gold_tables()
    for table, key in (("dim_genre", "genre_sk"), ("dim_time", "time_sk"),
                       ("dim_region", "region_sk"), ("dim_artist", "artist_sk")):
        keys = sorted(r[0] for r in gold[table].select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), table
    counts = {t: gold[t].count() for t in ("fact_track", "fact_track_popularity")}
    assert counts["fact_track"] == counts["fact_track_popularity"]
