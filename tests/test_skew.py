"""Heavily skewed made-up input: one artist on a third of the lines, one id on hundreds."""

from __future__ import annotations

import pytest
from cadenza.sources.sinks import write_parquet
from tests.builders import origin_rows, raw_lines

QUERIES = (
    "clean_tracks_silver", "match_track_origins", "dim_artist", "dim_genre", "fact_track",
    "genre_feature_means", "country_feature_signature", "top_tracks_per_genre",
    "artist_catalogue_summary", "duplicate_track_report", "top_unmatched_artists",
)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    lines = []
    for i in range(3000):
        if i % 3 == 0:
            artist = ("Hot Artist", "HOT ARTIST (Live)", "Hót Ártist")[i % 9 // 3]
        elif i % 11 == 0:
            artist = "!!!"
        else:
            artist = f"Artist {i % 97}"
        track = "hot-id" if i % 7 == 0 else f"id-{i}"
        lines.append({"track_id": track, "artist_name": artist, "popularity": str(i % 101),
                      "genre": "pop" if i % 2 else f"genre-{i % 23}", "year": str(2000 + i % 20),
                      "danceability": str((i % 50) / 50), "energy": None if i % 13 == 0 else "0.5"})
    write_parquet(raw_lines(spark, lines), f"{folder}/raw_tracks.parquet")
    origins = [{"artist_name": "Hot Artist", "country": "PT", "area": "Porto", "mb_artist_mbid": "m-hot"},
               {"artist_name": "hot artist", "country": "ES", "area": None}]
    origins += [{"artist_name": f"Artist {i}", "country": f"C{i % 5}"} for i in range(0, 97, 2)]
    write_parquet(origin_rows(spark, origins), f"{folder}/artist_origins.parquet")
    return folder


def test_salted_origin_join_equals_broadcast_join(spark, skewed):
    from pyspark.sql import functions as F

    from cadenza.operators.joins import lookup_join
    from cadenza.plans import silver as silver_plan
    from cadenza.plans.bronze import to_bronze
    from cadenza.sources.tables import read_artist_origins, read_raw_tracks

    tracks = silver_plan.clean_tracks(to_bronze(read_raw_tracks(spark, f"{skewed}/raw_tracks.parquet")))
    lookup = silver_plan.origin_lookup_by_key(read_artist_origins(spark, f"{skewed}/artist_origins.parquet"))
    broadcast = lookup_join(tracks, lookup, "artist_key", "left", salt_by=["track_id"])
    salted = lookup_join(tracks, lookup, "artist_key", "left", broadcast_bytes=0, salt_by=["track_id"])
    assert "__salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    cols = ["track_id", "artist_key", "country", "area", "mb_artist_mbid"]
    assert sorted(map(tuple, salted.select(*cols).collect()), key=str) == sorted(
        map(tuple, broadcast.select(*cols).collect()), key=str)
    assert salted.where(F.col("artist_key") == "hot artist").count() == tracks.where(
        F.col("artist_key") == "hot artist").count()
