"""Questions answered from the gold star schema.

Q1: which audio features go with popularity; Q2: how features move year by
year; Q3: how they differ by artist country; Q4: how they differ by genre;
plus related views over the same tables.

Every function takes ``gold``, a mapping from table name to DataFrame. Where
a fact meets a dimension, the fact is first aggregated on its own surrogate
key (sums and counts, combined on the map side) and only that small result is
joined, so an artist or genre holding a large share of the tracks never
lands whole on one task, whatever join Spark picks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.sampling import seeded_sample
from cadenza.operators.stats import pair_count, pearson
from cadenza.operators.topk import largest

Gold = Mapping[str, DataFrame]

DEFAULT_YEARLY_FEATURES = ("danceability", "energy", "acousticness")


def _check_feature(feature: str) -> None:
    if feature not in schemas.FEATURES:
        raise ValueError(f"unknown feature {feature!r}; choose one of {schemas.FEATURES}")


def _check_range(name: str, value: int, lo: int, hi: int) -> None:
    if not lo <= value <= hi:
        raise ValueError(f"{name} must be between {lo} and {hi}, got {value}")


def _feature_sums(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per key: row count, and per feature the sum and count of non-NULL values."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [F.sum(f).alias(f"{f}__sum"), F.count(f).alias(f"{f}__cnt")]
    return df.groupBy(*keys).agg(*aggs)


def _means_from_sums(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Regroup partial sums by ``keys``: total rows and the mean of each feature."""
    aggs = [F.sum("n").cast("long").alias("n")]
    for f in features:
        aggs.append(F.try_divide(F.sum(f"{f}__sum"), F.sum(f"{f}__cnt")).cast("double").alias(f))
    return df.groupBy(*keys).agg(*aggs)


def with_popularity(gold: Gold, *fact_cols: str) -> DataFrame:
    """fact_track inner-joined to fact_track_popularity on track_sk."""
    fact = gold["fact_track"].select("track_sk", *[c for c in fact_cols if c != "track_sk"])
    pop = gold["fact_track_popularity"].select("track_sk", "spotify_popularity")
    return fact.join(pop, "track_sk")


def _artist_countries(gold: Gold) -> DataFrame:
    """artist_sk -> country_code for artists whose region has a country."""
    regions = gold["dim_region"].where(F.col("country_code").isNotNull())
    return gold["dim_artist"].select("artist_sk", "region_sk").join(
        regions.select("region_sk", "country_code"), "region_sk"
    ).select("artist_sk", "country_code")


# Overview -------------------------------------------------------------------

def catalogue_overview(gold: Gold) -> DataFrame:
    """One row: tracks, artists, genres, regions, year span and origin share."""
    fact = gold["fact_track"].agg(
        F.count(F.lit(1)).cast("long").alias("n_tracks"),
        F.count_if(F.col("match_method") == schemas.MATCHED_BY_KEY).alias("matched"),
    )

    def rows(name: str, alias: str) -> DataFrame:
        return gold[name].agg(F.count(F.lit(1)).cast("long").alias(alias))

    years = gold["dim_time"].agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    out = (fact.crossJoin(rows("dim_artist", "n_artists")).crossJoin(rows("dim_genre", "n_genres"))
           .crossJoin(rows("dim_region", "n_regions")).crossJoin(years))
    pct = F.coalesce(F.try_divide(F.col("matched") * 100.0, F.col("n_tracks")), F.lit(0.0))
    return out.select(
        "n_tracks", "n_artists", "n_genres", "n_regions",
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        pct.cast("double").alias("origin_pct"),
    )


# Q1: features and popularity -------------------------------------------------

def _stack_pairs(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """One row per input row and (label_a, label_b, x, y) pair: keys, feature_a, feature_b, x, y.

    Reshaping before aggregating keeps the aggregate to a handful of buffers
    per group, so it stays in generated code with map-side partial results,
    however many feature pairs are asked for.
    """
    cells = [F.struct(F.lit(la).alias("feature_a"), F.lit(lb).alias("feature_b"),
                      F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
             for la, lb, x, y in pairs]
    return df.select(*keys, F.inline(F.array(*cells)))


def _pair_stats(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    return stacked.groupBy(*keys, "feature_a", "feature_b").agg(
        pair_count(x, y).cast("long").alias("pairs"),
        pearson(x, y).alias("correlation"),
    )


def feature_popularity_correlations(gold: Gold, features: Sequence[str] = schemas.FEATURES) -> DataFrame:
    """Pearson correlation of each feature with popularity, NULLs dropped pair by pair.

    Features whose correlation is undefined (under two pairs, or no variance)
    are omitted.
    """
    for f in features:
        _check_feature(f)
    rows = with_popularity(gold, *features)
    stacked = _stack_pairs(rows, [], [(f, "", f, "spotify_popularity") for f in features])
    return (_pair_stats(stacked, []).where(F.col("correlation").isNotNull())
            .select(F.col("feature_a").alias("feature"), "correlation"))


def track_popularity_pairs(gold: Gold, feature: str = "danceability") -> DataFrame:
    """(track_sk, x = feature, y = popularity) for tracks with both values."""
    _check_feature(feature)
    pairs = with_popularity(gold, feature)
    return pairs.where(F.col(feature).isNotNull() & F.col("spotify_popularity").isNotNull()).select(
        "track_sk", F.col(feature).alias("x"), F.col("spotify_popularity").alias("y")
    )


def popularity_scatter_sample(gold: Gold, feature: str = "danceability", n: int = 5000,
                              seed: int = 42) -> DataFrame:
    """A uniform random sample of exactly min(n, eligible) (x, y) pairs; repeatable by seed."""
    pairs = track_popularity_pairs(gold, feature)
    return seeded_sample(pairs, n, seed, ["track_sk"]).select("x", "y")


def feature_correlation_matrix(gold: Gold, features: Sequence[str] = schemas.FEATURES) -> DataFrame:
    """Pearson correlation and pair count for every feature pair (a before b)."""
    pairs = [(a, b, a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    stacked = _stack_pairs(gold["fact_track"], [], pairs)
    return _pair_stats(stacked, []).select("feature_a", "feature_b", "pairs", "correlation")


def popularity_band_profile(gold: Gold) -> DataFrame:
    """Mean features per ten-point popularity band (100 joins band 90)."""
    pairs = with_popularity(gold, *schemas.FEATURES)
    pop = F.col("spotify_popularity")
    rated = pairs.where(pop.isNotNull() & (pop >= 0) & (pop <= 100))
    banded = rated.withColumn("band", F.least(F.floor(pop / 10) * 10, F.lit(90)).cast("int"))
    out = banded.groupBy("band").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        *[F.avg(f).alias(f) for f in schemas.FEATURES],
    )
    return out.orderBy("band")


# Q2: trends over time ---------------------------------------------------------

def yearly_feature_means(gold: Gold, features: Sequence[str] = DEFAULT_YEARLY_FEATURES) -> DataFrame:
    """Mean of each chosen feature per release year, in ascending year."""
    for f in features:
        _check_feature(f)
    sums = _feature_sums(gold["fact_track"].where(F.col("time_sk").isNotNull()), ["time_sk"], features)
    joined = sums.join(gold["dim_time"].select("time_sk", "year"), "time_sk")
    return _means_from_sums(joined, ["year"], features).select("year", *features).orderBy("year")


def yearly_feature_means_long(gold: Gold, features: Sequence[str] = DEFAULT_YEARLY_FEATURES) -> DataFrame:
    """The yearly means as (year, feature, mean) rows; NULL means are kept."""
    wide = yearly_feature_means(gold, features)
    return wide.unpivot(["year"], list(features), "feature", "mean").orderBy("year", "feature")


def decade_feature_means(gold: Gold) -> DataFrame:
    """Track count and mean of each feature per release decade."""
    sums = _feature_sums(gold["fact_track"].where(F.col("time_sk").isNotNull()), ["time_sk"],
                         schemas.FEATURES)
    joined = sums.join(gold["dim_time"].select("time_sk", "decade"), "time_sk")
    return (_means_from_sums(joined, ["decade"], schemas.FEATURES)
            .withColumnRenamed("n", "tracks").orderBy("decade"))


def yearly_popularity_trend(gold: Gold) -> DataFrame:
    """Per year: tracks, rated tracks, mean popularity and share of zero popularity."""
    pairs = with_popularity(gold, "time_sk").where(F.col("time_sk").isNotNull())
    pop = F.col("spotify_popularity")
    per_time = pairs.groupBy("time_sk").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count(pop).alias("rated"),
        F.sum(pop).alias("pop_sum"),
        F.count_if(pop == 0).alias("zeros"),
    )
    joined = per_time.join(gold["dim_time"].select("time_sk", "year"), "time_sk")
    per_year = joined.groupBy("year").agg(
        F.sum("tracks").cast("long").alias("tracks"),
        F.sum("rated").cast("long").alias("rated"),
        F.sum("pop_sum").alias("pop_sum"),
        F.sum("zeros").alias("zeros"),
    )
    return per_year.select(
        "year", "tracks", "rated",
        F.try_divide(F.col("pop_sum").cast("double"), F.col("rated")).alias("mean_popularity"),
        F.try_divide(F.col("zeros").cast("double"), F.col("rated")).alias("zero_share"),
    ).orderBy("year")


def distinct_artists_by_year_approx(gold: Gold, rsd: float = 0.01) -> DataFrame:
    """Tracks (exact) and distinct artists (HyperLogLog++ estimate) per year."""
    fact = gold["fact_track"].where(F.col("time_sk").isNotNull())
    per_time = fact.groupBy("time_sk").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.approx_count_distinct("artist_sk", rsd).cast("long").alias("artists"),
    )
    return (per_time.join(gold["dim_time"].select("time_sk", "year"), "time_sk")
            .select("year", "tracks", "artists").orderBy("year"))


# Q3: artist countries ------------------------------------------------------------

def _country_means(gold: Gold, features: Sequence[str]) -> DataFrame:
    fact = gold["fact_track"].where(F.col("artist_sk").isNotNull())
    sums = _feature_sums(fact, ["artist_sk"], features)
    joined = sums.join(_artist_countries(gold), "artist_sk")
    return _means_from_sums(joined, ["country_code"], features)


def country_feature_signature(gold: Gold, feature: str = "danceability", top: int = 10,
                              min_tracks: int = 30) -> DataFrame:
    """Count and mean of one feature for the largest countries with at least ``min_tracks``.

    The count includes tracks whose feature is NULL. Returned sorted by mean.
    """
    _check_feature(feature)
    _check_range("top", top, 5, 20)
    means = _country_means(gold, [feature]).where(F.col("n") >= min_tracks)
    chosen = largest(means, "n", "country_code", top)
    return chosen.select("country_code", "n", F.col(feature).alias("mean")).orderBy(
        F.col("mean").asc_nulls_last(), "country_code")


def country_profile(gold: Gold, top: int = 10, min_tracks: int = 30) -> DataFrame:
    """All six feature means for the largest countries with at least ``min_tracks``."""
    means = _country_means(gold, schemas.FEATURES).where(F.col("n") >= min_tracks)
    chosen = largest(means, "n", "country_code", top)
    return chosen.select("country_code", "n", *schemas.FEATURES).orderBy(F.col("n").desc(), "country_code")


def country_genre_mix(gold: Gold) -> DataFrame:
    """Tracks per (country, genre) and each genre's share of its country's tracks."""
    fact = gold["fact_track"].where(F.col("artist_sk").isNotNull() & F.col("genre_sk").isNotNull())
    pairs = fact.groupBy("artist_sk", "genre_sk").agg(F.count(F.lit(1)).alias("tracks"))
    joined = (pairs.join(_artist_countries(gold), "artist_sk")
              .join(gold["dim_genre"], "genre_sk"))
    mix = joined.groupBy("country_code", "genre_name").agg(F.sum("tracks").cast("long").alias("tracks"))
    country_total = F.sum("tracks").over(Window.partitionBy("country_code"))
    return mix.withColumn("share", (F.col("tracks") / country_total).cast("double"))


# Q4: genres -------------------------------------------------------------------

def _genre_means(gold: Gold, features: Sequence[str]) -> DataFrame:
    fact = gold["fact_track"].where(F.col("genre_sk").isNotNull())
    sums = _feature_sums(fact, ["genre_sk"], features)
    joined = sums.join(gold["dim_genre"], "genre_sk")
    return _means_from_sums(joined, ["genre_name"], features)


def genre_feature_means(gold: Gold, feature: str = "danceability", top: int = 15) -> DataFrame:
    """Count and mean of one feature for the ``top`` genres by track count, sorted by mean."""
    _check_feature(feature)
    _check_range("top", top, 5, 30)
    chosen = largest(_genre_means(gold, [feature]), "n", "genre_name", top)
    return chosen.select("genre_name", "n", F.col(feature).alias("mean")).orderBy(
        F.col("mean").asc_nulls_last(), "genre_name")


def genre_profile(gold: Gold, top: int = 15) -> DataFrame:
    """Mean of all six features for the ``top`` genres by track count."""
    chosen = largest(_genre_means(gold, schemas.FEATURES), "n", "genre_name", top)
    return chosen.orderBy(F.col("n").desc(), "genre_name").select("genre_name", *schemas.FEATURES)


def minmax_normalize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale each column to [0, 1] over the rows of ``df``; a constant column gives NULL.

    Meant for small result tables: the bounds are one aggregate row joined back.
    """
    bounds = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols],
                    *[F.max(c).alias(f"{c}__hi") for c in cols])
    scaled = df.crossJoin(F.broadcast(bounds))
    out = [
        F.try_divide(F.col(c) - F.col(f"{c}__lo"), F.col(f"{c}__hi") - F.col(f"{c}__lo")).alias(c)
        if c in cols else F.col(c)
        for c in df.columns
    ]
    return scaled.select(*out)


def genre_profile_normalized(gold: Gold, top: int = 15) -> DataFrame:
    """The genre profile scaled per feature to [0, 1] across its genres."""
    return minmax_normalize(genre_profile(gold, top), schemas.FEATURES)


def _top_genres(gold: Gold, top: int, fact: DataFrame | None = None) -> DataFrame:
    """genre_sk and genre_name of the ``top`` genres by track count."""
    fact = gold["fact_track"] if fact is None else fact
    counts = fact.where(F.col("genre_sk").isNotNull()).groupBy("genre_sk").agg(
        F.count(F.lit(1)).alias("n"))
    named = counts.join(gold["dim_genre"], "genre_sk")
    return largest(named, "n", "genre_name", top).select("genre_sk", "genre_name")


def genre_feature_dispersion(gold: Gold, top: int = 15) -> DataFrame:
    """Per top genre and feature: non-NULL count, mean and sample standard deviation."""
    fact = gold["fact_track"].where(F.col("genre_sk").isNotNull())
    stacked = fact.select("genre_sk", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in schemas.FEATURES])))
    stats = stacked.groupBy("genre_sk", "feature").agg(
        F.count("v").cast("long").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
    )
    chosen = _top_genres(gold, top)
    return stats.join(chosen, "genre_sk").select("genre_name", "feature", "n", "mean", "stddev")


def feature_correlations_by_genre(gold: Gold, top: int = 15) -> DataFrame:
    """Feature-popularity correlations within each of the ``top`` genres; undefined ones omitted."""
    rows = with_popularity(gold, "genre_sk", *schemas.FEATURES).where(F.col("genre_sk").isNotNull())
    stacked = _stack_pairs(rows, ["genre_sk"], [(f, "", f, "spotify_popularity") for f in schemas.FEATURES])
    stats = _pair_stats(stacked, ["genre_sk"])
    chosen = _top_genres(gold, top, rows)
    return (stats.join(chosen, "genre_sk")
            .where(F.col("correlation").isNotNull())
            .select("genre_name", F.col("feature_a").alias("feature"), "pairs", "correlation"))


def yearly_genre_share(gold: Gold, top: int = 15) -> DataFrame:
    """Each top genre's share of every year's tracks (share of all genres that year)."""
    fact = gold["fact_track"].where(F.col("time_sk").isNotNull() & F.col("genre_sk").isNotNull())
    cells = fact.groupBy("time_sk", "genre_sk").agg(F.count(F.lit(1)).alias("tracks"))
    joined = (cells.join(gold["dim_time"].select("time_sk", "year"), "time_sk")
              .join(gold["dim_genre"], "genre_sk"))
    per_year = joined.groupBy("year", "genre_name").agg(F.sum("tracks").cast("long").alias("tracks"))
    with_share = per_year.withColumn(
        "share", (F.col("tracks") / F.sum("tracks").over(Window.partitionBy("year"))).cast("double"))
    totals = per_year.groupBy("genre_name").agg(F.sum("tracks").alias("n"))
    chosen = largest(totals, "n", "genre_name", top).select("genre_name")
    return with_share.join(chosen, "genre_name", "left_semi").select("year", "genre_name", "tracks", "share")


def popularity_quantiles_by_genre(gold: Gold, accuracy: int = 10000) -> DataFrame:
    """Per genre: rated track count and approximate popularity quartiles and 90th percentile.

    Rank error is at most n / ``accuracy`` per group.
    """
    pairs = with_popularity(gold, "genre_sk").where(
        F.col("genre_sk").isNotNull() & F.col("spotify_popularity").isNotNull())
    q = F.percentile_approx("spotify_popularity", [0.25, 0.5, 0.75, 0.9], accuracy)
    per = pairs.groupBy("genre_sk").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return per.join(gold["dim_genre"], "genre_sk").select(
        "genre_name", "n",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def top_tracks_per_genre(gold: Gold, k: int = 10) -> DataFrame:
    """The ``k`` most popular tracks of every genre, ties by track_sk.

    Ranked within genre_sk with ``row_number() <= k``, which Spark limits per
    task before the shuffle, so a very large genre moves only k rows per task.
    """
    pairs = with_popularity(gold, "genre_sk", "title").where(
        F.col("genre_sk").isNotNull() & F.col("spotify_popularity").isNotNull())
    w = Window.partitionBy("genre_sk").orderBy(F.col("spotify_popularity").desc(), F.col("track_sk"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(gold["dim_genre"], "genre_sk").select(
        "genre_name", F.col("rank").cast("int"), "track_sk", "title", "spotify_popularity")


# Artists ------------------------------------------------------------------------

def artist_catalogue_summary(gold: Gold) -> DataFrame:
    """Per artist: tracks, mean popularity, first and last year, distinct genres.

    Every dim_artist row appears, with 0 tracks when it has none.
    """
    fact = gold["fact_track"].where(F.col("artist_sk").isNotNull()).select(
        "track_sk", "artist_sk", "genre_sk", "time_sk")
    pop = gold["fact_track_popularity"].select("track_sk", "spotify_popularity")
    years = gold["dim_time"].select("time_sk", "year")
    rows = fact.join(pop, "track_sk", "left").join(years, "time_sk", "left")
    per_artist = rows.groupBy("artist_sk").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("spotify_popularity").alias("mean_popularity"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("genre_sk").alias("genres"),
    )
    out = gold["dim_artist"].select("artist_sk", "artist_key").join(per_artist, "artist_sk", "left")
    return out.select(
        "artist_sk", "artist_key",
        F.coalesce(F.col("tracks"), F.lit(0)).cast("long").alias("tracks"),
        F.col("mean_popularity").cast("double"),
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        F.coalesce(F.col("genres"), F.lit(0)).cast("long").alias("genres"),
    )


def _mean(col: str) -> Column:
    return F.avg(col).cast("double")


def match_bias_check(matched: DataFrame) -> DataFrame:
    """Tracks with and without a known origin compared on popularity, features and year."""
    return matched.groupBy("match_method").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        _mean("popularity").alias("mean_popularity"),
        _mean("danceability").alias("danceability"),
        _mean("energy").alias("energy"),
        _mean("acousticness").alias("acousticness"),
        _mean("year").alias("mean_year"),
    )


def origin_coverage_by_decade(matched: DataFrame) -> DataFrame:
    """Per decade (NULL is one row): tracks, matched by label, with a country, label share."""
    per = matched.groupBy("decade").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.count_if(F.col("match_method") == schemas.MATCHED_BY_KEY).cast("long").alias("by_label"),
        F.count_if(F.col("country").isNotNull()).cast("long").alias("by_country"),
    )
    return per.withColumn("label_pct", (F.col("by_label") * 100.0 / F.col("tracks")).cast("double"))


def origin_coverage_by_genre(matched: DataFrame) -> DataFrame:
    """Per genre label (NULL is one row): tracks, matched by label, with a country, label share.

    Shows whether the country questions rest on a sample biased toward some genres.
    """
    per = matched.groupBy("genre").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.count_if(F.col("match_method") == schemas.MATCHED_BY_KEY).cast("long").alias("by_label"),
        F.count_if(F.col("country").isNotNull()).cast("long").alias("by_country"),
    )
    return per.withColumn("label_pct", (F.col("by_label") * 100.0 / F.col("tracks")).cast("double"))


def country_popularity(gold: Gold, min_tracks: int = 30) -> DataFrame:
    """Per artist country with at least ``min_tracks`` tracks: tracks, rated tracks, mean popularity."""
    rows = with_popularity(gold, "artist_sk").where(F.col("artist_sk").isNotNull())
    pop = F.col("spotify_popularity")
    per_artist = rows.groupBy("artist_sk").agg(
        F.count(F.lit(1)).alias("n"), F.count(pop).alias("rated"), F.sum(pop).alias("pop_sum"))
    per_country = per_artist.join(_artist_countries(gold), "artist_sk").groupBy("country_code").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("rated").cast("long").alias("rated"),
        F.sum("pop_sum").alias("pop_sum"),
    )
    return per_country.where(F.col("n") >= min_tracks).select(
        "country_code", "n", "rated",
        F.try_divide(F.col("pop_sum").cast("double"), F.col("rated")).alias("mean_popularity"),
    )
