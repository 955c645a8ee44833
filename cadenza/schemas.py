"""Fixed schemas of the catalogue's inputs and stored layers.

Inputs are always read with these schemas, never inferred: a raw line keeps
every field as text so that bad values survive until silver decides what they
mean.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six audio features the analytics compare, in display order.
FEATURES = ("danceability", "energy", "valence", "acousticness", "loudness", "tempo")
# Features whose valid range is [0, 1].
UNIT_FEATURES = ("danceability", "energy", "valence", "acousticness")

# Columns of one raw catalogue line, in file order (the first is the line number).
RAW_TEXT_COLUMNS = (
    "artist_name", "track_name", "track_id", "popularity", "year", "genre",
    "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "duration_ms", "time_signature",
)
RAW_COLUMNS = ("row_index",) + RAW_TEXT_COLUMNS

RAW_TRACKS = T.StructType(
    [T.StructField("row_index", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

BRONZE = T.StructType(RAW_TRACKS.fields + [T.StructField("decade", T.IntegerType())])

SILVER_COLUMNS = (
    "track_id", "track_name", "artist_name", "artist_key", "popularity", "year",
    "decade", "genre", *FEATURES, "duration_ms",
)

ORIGIN_COLUMNS = ("country", "mb_artist_mbid", "area")
MATCHED_COLUMNS = SILVER_COLUMNS + ORIGIN_COLUMNS + ("match_method",)

ARTIST_ORIGINS = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "artist_name", "mb_artist_mbid", "mb_name", "country", "area", "begin_area", "type",
    )]
)

RESPONSES = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Match labels.
MATCHED_BY_KEY = "mb_artist_key"
NO_MATCH = "no_match"

GOLD_TABLES = (
    "dim_genre", "dim_time", "dim_region", "dim_artist", "fact_track", "fact_track_popularity",
)
