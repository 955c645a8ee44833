"""Files for other programs: where they lie, what replaces them, and how landed JSON is read."""

from __future__ import annotations

import json

import pytest
from tests.builders import origin_rows, raw_lines

from cadenza import jobs, schemas
from cadenza.sources.sinks import write_parquet
from cadenza.workspace import newest_version, write_version

# Bodies made up for this test, most of them deliberately broken or odd.
BODIES = [
    '{"a": 1}', '{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 2}}', '[{"a": 1, "a": 2}]', "[]", "[1, 2]", "1", '"text"', "null",
    '{"a":1}] x', "1],[2", '{"a": 1} {"b": 2}', "{} x", '{"a": 1', "<html>", '{"a": 1}}', "",
]


def _kind(body: str) -> str | None:
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return "object" if isinstance(value, dict) else "array" if isinstance(value, list) else "null" if value is None else "scalar"


def _responses(spark, path: str, bodies: dict[str, str]) -> None:
    rows = spark.createDataFrame([(k, 200, b) for k, b in bodies.items()], "request_key string, status int, body string")
    log = rows.selectExpr("request_key", "timestamp'2026-01-01' AS fetched_at", "status", "body")
    write_parquet(log.select(*schemas.RESPONSES.fieldNames()), path)


def test_a_stopped_write_leaves_the_version_before(spark, scratch):
    def stopped(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise RuntimeError("stopped")

    folder = f"{scratch}/numbers"
    assert newest_version(spark, folder) is None
    first = write_version(spark, folder, spark.range(3).write.parquet)
    with pytest.raises(RuntimeError, match="stopped"):
        write_version(spark, folder, stopped)
    assert newest_version(spark, folder) == first
    second = write_version(spark, folder, spark.range(5).write.parquet)
    assert newest_version(spark, folder) == second != first
    assert [spark.read.parquet(p).count() for p in (first, second)] == [3, 5]


def test_the_lookup_of_landed_responses_serves_as_match_input(spark, scratch):
    write_parquet(raw_lines(spark, [{"track_id": "a", "artist_name": "One"}, {"track_id": "b", "artist_name": "Two"}]),
                  f"{scratch}/raw_tracks.parquet")
    write_parquet(origin_rows(spark, [{"artist_name": "Two", "country": "SE"}]), f"{scratch}/artist_origins.parquet")
    countries = []
    for country in ("PT", "NO"):
        _responses(spark, f"{scratch}/artist_responses.parquet",
                   {"One": json.dumps({"artist-list": [{"id": "m1", "name": "One", "country": country}]})})
        jobs.flatten_artist_responses(spark, scratch)
        origins = jobs.newest_output(spark, scratch, "artist_origins")
        matched = jobs.match_track_origins(spark, scratch, origins)
        countries.append({r["track_id"]: r["country"] for r in matched.collect()})
    assert countries == [{"a": "PT", "b": None}, {"a": "NO", "b": None}]


def test_worklists_are_replaced_in_one_fixed_folder(spark, scratch):
    found = []
    for name in ("One", "Two"):
        write_parquet(raw_lines(spark, [{"track_id": "a", "artist_name": name}]), f"{scratch}/raw_tracks.parquet")
        jobs.artist_lookup_worklist(spark, scratch)
        found.append(jobs.newest_output(spark, scratch, "artist_names"))
    assert found[0].rsplit("/", 1)[0] == found[1].rsplit("/", 1)[0]
    assert [spark.read.json(path).first()["artist_name"] for path in found] == ["One", "Two"]
