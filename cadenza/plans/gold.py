"""Gold: a snowflake of four dimensions and two facts, keyed by dense surrogates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions.numbers import decade_of
from cadenza.operators.joins import lookup_join
from cadenza.operators.keys import dense_keys


def dim_genre(matched: DataFrame) -> DataFrame:
    """Distinct non-NULL genre labels (exact text), keyed 1..N in code-point order."""
    genres = matched.where(F.col("genre").isNotNull()).select(F.col("genre").alias("genre_name")).distinct()
    return dense_keys(genres, [F.col("genre_name")], "genre_sk").select("genre_sk", "genre_name")


def dim_time(matched: DataFrame) -> DataFrame:
    """Distinct non-NULL years with their decade, keyed 1..N by year."""
    years = matched.where(F.col("year").isNotNull()).select("year").distinct()
    keyed = dense_keys(years, [F.col("year")], "time_sk")
    return keyed.select("time_sk", "year", decade_of("year").alias("decade"))


def dim_region(matched: DataFrame) -> DataFrame:
    """Distinct (country, area) pairs with at least one known, NULL being a value.

    Keyed 1..N by country then area, both ascending with NULLs last.
    """
    pairs = (
        matched.where(F.col("country").isNotNull() | F.col("area").isNotNull())
        .select(F.col("country").alias("country_code"), F.col("area").alias("area_name"))
        .distinct()
    )
    order = [F.col("country_code").asc_nulls_last(), F.col("area_name").asc_nulls_last()]
    return dense_keys(pairs, order, "region_sk").select("region_sk", "country_code", "area_name")


def dim_artist(matched: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per non-NULL artist key, with a display name, registry id and region.

    The display name is the smallest raw spelling; origin values are the
    key's (equal on all its tracks). The region is found by a join where NULL
    equals NULL; an artist with no origin gets a NULL region. Keys are 1..N
    in artist_key order.
    """
    artists = matched.where(F.col("artist_key").isNotNull()).groupBy("artist_key").agg(
        F.min("artist_name").alias("artist_name"),
        F.min("mb_artist_mbid").alias("mb_artist_mbid"),
        F.min("country").alias("country"),
        F.min("area").alias("area"),
    )
    with_region = artists.join(
        regions,
        F.col("country").eqNullSafe(regions["country_code"])
        & F.col("area").eqNullSafe(regions["area_name"]),
        "left",
    )
    keyed = dense_keys(
        with_region.select("artist_key", "artist_name", "mb_artist_mbid", "region_sk"),
        [F.col("artist_key")],
        "artist_sk",
    )
    return keyed.select("artist_sk", "artist_key", "artist_name", "mb_artist_mbid", "region_sk")


def fact_track(matched: DataFrame, artists: DataFrame, genres: DataFrame, times: DataFrame) -> DataFrame:
    """Each matched track with surrogate keys; a NULL natural key gives a NULL key.

    The artist dimension grows with the catalogue, so it joins through
    :func:`lookup_join` (broadcast when checked small, else split for
    artists with many tracks). Genre and year dimensions join on their
    stored file size, which Spark checks before broadcasting.
    """
    with_artist = lookup_join(matched, artists.select("artist_key", "artist_sk"), "artist_key", "left",
                              salt_by=["track_id"])
    joined = (
        with_artist
        .join(genres, F.col("genre") == F.col("genre_name"), "left")
        .join(times.select(F.col("year").alias("t_year"), "time_sk"), F.col("year") == F.col("t_year"), "left")
    )
    return joined.select(
        F.col("track_id").alias("track_sk"),
        F.col("track_id").alias("spotify_track_id"),
        F.col("track_name").alias("title"),
        "artist_sk",
        "genre_sk",
        "time_sk",
        *schemas.FEATURES,
        "duration_ms",
        "match_method",
    )


def fact_track_popularity(matched: DataFrame, snapshot_date=None) -> DataFrame:
    """Popularity per track, two empty audience columns and the load date.

    ``snapshot_date`` is a ``datetime.date`` or ISO text; the default is the
    current date.
    """
    date = F.current_date() if snapshot_date is None else F.lit(str(snapshot_date)).cast("date")
    return matched.select(
        F.col("track_id").alias("track_sk"),
        F.col("popularity").alias("spotify_popularity"),
        F.lit(None).cast("int").alias("lastfm_listeners"),
        F.lit(None).cast("int").alias("lastfm_playcount"),
        date.alias("snapshot_date"),
    )
