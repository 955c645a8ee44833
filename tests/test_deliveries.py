"""Delivered lookups and files, artist identities and similar tracks, against plain readings of the same rows."""

from __future__ import annotations

import datetime
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from tests.builders import origin_rows, raw_lines

from cadenza import jobs, schemas
from cadenza.operators.components import components
from cadenza.sources.tables import read_raw_tracks_csv

ORIGIN_FIELDS = schemas.ARTIST_ORIGINS.fieldNames()


def plain_origin(line: str) -> tuple | None:
    try:
        fields = json.loads(line)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    return tuple(v if isinstance(v := fields.get(c), str) else None for c in ORIGIN_FIELDS)


# Lines made up for this test, most of them deliberately broken.
ODD_LINES = [
    '{"artist_name": "A", "country": "DE"}', ' \t{"artist_name": ""}  ', '{}', "", "  ", "null", "[]", '"text"', "502 Bad Gateway",
    '{"artist_name": "B"} {"artist_name": "C"}', '{"artist_name": "B"}, {"artist_name": "C"}', '{"artist_name": "B"', '{} ] [ {}',
    "{} x", "x {}", '{"type": 5, "area": null}', '{"artist_name": "caf\\u00e9 \\"x\\""}', "{'artist_name': 'A'}", '{"tags": [{"a": 1}], "area": "X"}',
    '{"score": 01}', '[{"artist_name": "A"}]', '{"a":1}}', '{"artist_name": "}] [{"}',
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_groups_equal_a_plain_search(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {r["artist_key"]: tuple(r)[1:] for r in jobs.artist_identity_groups(spark, source).collect()}
    key_of = {}
    names = spark.read.parquet(f"{source}/artist_origins.parquet").select("artist_name", "mb_artist_mbid").union(
        spark.read.parquet(f"{source}/recordings.parquet").select("artist_name", "mb_artist_mbid"))
    from cadenza.functions.text import artist_key

    linked, keys = defaultdict(set), set()
    for key, mbid in names.select(artist_key("artist_name"), "mb_artist_mbid").distinct().collect():
        if key:
            keys.add(key)
            if mbid:
                linked[mbid].add(key)
    tracks = Counter(r[0] for r in jobs.clean_tracks_silver(spark, source).select("artist_key").collect() if r[0])
    key_of = {k: {k} for k in keys | tracks.keys()}
    for group in linked.values():
        merged = set().union(*(key_of[k] for k in group))
        key_of.update(dict.fromkeys(merged, merged))
    assert got == {k: (min(g), len(g), sum(tracks[x] for x in g)) for k, g in key_of.items()}


def test_components_follow_long_chains(spark):
    chain = spark.range(300).selectExpr("lpad(id, 4, '0') a", "lpad(id + 1, 4, '0') b")
    found = components(chain).collect()
    assert {r["root"] for r in found} == {"0000"} and len(found) == 300
    assert components(chain.limit(0)).count() == 0


def neighbours(rows):
    found = defaultdict(list)
    for track, rank, other, distance in sorted(rows):
        found[track].append((rank, other, distance))
    return found


def test_csv_files_with_different_column_orders(spark, scratch):
    rows = raw_lines(spark, [{"track_id": "x", "track_name": 'a "b",\nc'}, {"track_id": "y", "track_name": ""}, {"track_id": None}])
    from cadenza.sources.sinks import write_csv

    write_csv(rows.where("row_index = 0"), f"{scratch}/files/1")
    write_csv(rows.where("row_index > 0").select(*reversed(rows.columns)), f"{scratch}/files/2")
    got = read_raw_tracks_csv(spark, f"{scratch}/files").orderBy("row_index").collect()
    assert got == rows.orderBy("row_index").collect()
    write_csv(rows.drop("tempo"), f"{scratch}/files/3")
    with pytest.raises(Exception, match="tempo"):
        read_raw_tracks_csv(spark, f"{scratch}/files")


def test_tracks_are_matched_from_landed_responses(spark, scratch):
    raw_lines(spark, [{"track_id": "x", "artist_name": "Björk"}, {"track_id": "y", "artist_name": "Other"}]).write.parquet(
        f"{scratch}/raw_tracks.parquet")
    # Responses made up for this test; the file of known origins must play no part.
    hit = json.dumps({"count": 1, "artist-list": [{"id": "m1", "name": "Björk", "country": "IS"}]})
    at = datetime.datetime(2024, 1, 1)
    logged = [("bjork", at, 200, hit), ("Other", at, 503, None), ("Other", at, 502, "<html>")]
    spark.createDataFrame(logged, schemas.RESPONSES).write.parquet(f"{scratch}/artist_responses.parquet")
    origin_rows(spark, [{"artist_name": "Other", "country": "DE"}]).write.parquet(f"{scratch}/artist_origins.parquet")
    got = {r["track_id"]: (r["country"], r["mb_artist_mbid"], r["match_method"])
           for r in jobs.enrich_tracks_from_responses(spark, scratch).collect()}
    assert got == {"x": ("IS", "m1", "mb_artist_key"), "y": (None, None, "no_match")}
