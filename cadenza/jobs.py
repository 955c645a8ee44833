"""Runnable jobs: each takes a session and a folder of input tables.

The folder holds ``raw_tracks.parquet``, ``artist_origins.parquet`` and the
three landed-response logs. Jobs that only read silver, matched or gold use
the shared warehouse kept for exactly these inputs, built whole on first use.
Jobs that write (a stage, a report, a worklist, a lookup file) write into a
private run folder of their own, reading the stored layers before their stage
from the shared warehouse, so no job ever rewrites a layer another job reads.
Worklists, lookup files and exports become the newest version in a fixed folder
for each folder of input tables, where other programs find them (see :func:`newest_output`).
"""

from __future__ import annotations

import datetime
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cadenza import schemas
from cadenza.plans import (
    analytics,
    audience,
    confounders,
    fuzzy_match,
    identity,
    origin_update,
    profiling,
    quality,
    responses,
    stages,
)
from cadenza.plans import bronze as bronze_plan
from cadenza.plans import silver as silver_plan
from cadenza.plans.warehouse import Warehouse, newest_output
from cadenza.sources.sinks import read_csv_back, write_csv, write_json_lines, write_parquet
from cadenza.sources.tables import read_artist_origins, read_lines, read_raw_tracks, read_responses, table_path
from cadenza.streaming import ingest_available, refresh_silver
from cadenza.workspace import checkpoint_root, source_fingerprint

log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The shared, read-only warehouse of these inputs."""
    return Warehouse.for_source(spark, source_dir)


def _run(spark: SparkSession, source_dir: str) -> Warehouse:
    """A private warehouse for one writing job."""
    return Warehouse.private_run(spark, source_dir)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw_tracks(spark, table_path(source_dir, "raw_tracks"))


def _origins(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_artist_origins(spark, table_path(source_dir, "artist_origins"))


def _responses(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_responses(spark, table_path(source_dir, name))


# Stages and layers -------------------------------------------------------------

def ingest_tracks_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all raw lines as bronze and return the stored rows."""
    wh = _run(spark, source_dir)
    wh.ingest_bronze()
    return wh.read_bronze().select(*schemas.BRONZE.fieldNames())


def clean_tracks_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver from stored bronze and return the stored silver tracks."""
    wh = _run(spark, source_dir)
    wh.build_silver()
    return wh.read_silver()


def match_track_origins(spark: SparkSession, source_dir: str, origins: str | None = None) -> DataFrame:
    """Build matched tracks from stored silver and an origin lookup; return them.

    The lookup is the table in ``source_dir``, unless ``origins`` names another, such as a lookup file written
    by :func:`flatten_artist_responses` or :func:`load_origin_lines`.
    """
    wh = _run(spark, source_dir)
    wh.origins = origins or wh.origins
    wh.build_matched()
    return wh.read_matched()


def transform_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the transform stage from stored bronze; return stored matched tracks."""
    return stages.transform_stage(_run(spark, source_dir))


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the silver quality report over matched tracks, apply the gate, return the report."""
    wh = _run(spark, source_dir)
    wh.write_quality_report(enforce=True)
    return wh.read_report("silver_quality")


def build_gold_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the six gold tables from stored matched tracks; return their row counts."""
    wh = _run(spark, source_dir)
    wh.build_gold()
    return wh.gold_counts()


def gold_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold load report, apply the load gate, return the report."""
    wh = _run(spark, source_dir)
    wh.write_load_report(enforce=True)
    return wh.read_report("gold_load")


def load_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load stage from stored matched tracks; return the load report."""
    return stages.load_stage(_run(spark, source_dir))


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every stage from raw lines; return the load report."""
    return stages.full_refresh(_run(spark, source_dir))


def extract_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land bronze and write the lookup worklists; return one row per artifact."""
    return stages.extract_stage(_run(spark, source_dir))


def _stream_folder(spark: SparkSession, source_dir: str, layer: str) -> str:
    """Where a stream over these input files keeps its progress, so that a rerun goes on from there."""
    return f"{checkpoint_root(spark)}/cadenza-streams/{source_fingerprint(spark, source_dir, ('raw_tracks',))}/{layer}"


def bronze_stream_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the raw track files as a stream into bronze; return the final bronze rows.

    A rerun over the same files goes on where the last one stopped. Name a ``work_dir`` for a folder in which more
    files keep arriving.
    """
    work_dir = work_dir or _stream_folder(spark, source_dir, "bronze")
    return ingest_available(spark, source_dir, work_dir, file_glob="raw_tracks*.parquet")


def stream_silver_tracks(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add the raw track files that have arrived to a silver store; return its tracks.

    The rows equal those of a batch run over all files, whatever their order. Reruns and ``work_dir`` as for
    :func:`bronze_stream_ingest`.
    """
    work_dir = work_dir or _stream_folder(spark, source_dir, "silver")
    return refresh_silver(spark, source_dir, work_dir, file_glob="raw_tracks*.parquet")


def bronze_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct ids per stored bronze decade."""
    return bronze_plan.partition_counts(_warehouse(spark, source_dir).bronze())


def export_track_sample_csv(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """Write the first ``n`` raw lines as one headed CSV and return what reads back."""
    wh = _run(spark, source_dir)
    lines = bronze_plan.first_lines(_raw(spark, source_dir), n)
    path = wh.write_output("track_sample_csv", lambda path: write_csv(lines, path, single_file=True), ".csv")
    return read_csv_back(spark, path)


def artist_lookup_worklist(spark: SparkSession, source_dir: str, n: int | None = 200) -> DataFrame:
    """Write the artist-name worklist where the lookup client reads it; return it."""
    wh = _run(spark, source_dir)
    names = bronze_plan.artist_worklist(_raw(spark, source_dir), n)
    path = wh.write_output("artist_names", lambda path: write_json_lines(names, path), ".jsonl")
    return spark.read.schema("artist_name string").json(path)


def track_lookup_worklist(spark: SparkSession, source_dir: str, n: int | None = 500) -> DataFrame:
    """The first ``n`` raw track ids in id order, repeats kept."""
    return bronze_plan.track_worklist(_raw(spark, source_dir), n)


def track_request_batches(spark: SparkSession, source_dir: str, n: int | None = 500,
                          size: int = 40) -> DataFrame:
    """Write the track request batches where the lookup client reads them; return them."""
    wh = _run(spark, source_dir)
    batches = bronze_plan.request_batches(bronze_plan.track_worklist(_raw(spark, source_dir), n), size)
    path = wh.write_output("track_batches", lambda path: write_json_lines(batches, path), ".jsonl")
    return spark.read.schema("batch bigint, ids string, n_ids int").json(path)


# Keys and lookups ---------------------------------------------------------------

def artist_name_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw artist spelling with its artist key."""
    return silver_plan.artist_name_keys(_raw(spark, source_dir))


def origin_lookup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The origin lookup collapsed to one row per artist key."""
    return silver_plan.origin_lookup_by_key(_origins(spark, source_dir))


def artist_key_ambiguity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist keys whose origin lookups disagree on registry id, country or area."""
    return profiling.artist_key_ambiguity(_origins(spark, source_dir))


def unused_origin_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapsed origin lookups whose artist key matches no silver track."""
    wh = _warehouse(spark, source_dir)
    return profiling.unused_origin_lookups(_origins(spark, source_dir), wh.silver())


def artist_keys_without_featuring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw artist spelling with its key and the key cut before a featured guest."""
    return profiling.artist_keys_without_featuring(_raw(spark, source_dir))


# Gold tables ----------------------------------------------------------------------

def dim_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gold dim_genre: distinct non-NULL genre labels (exact text), keyed 1..N in code-point order."""
    return _warehouse(spark, source_dir).gold("dim_genre")


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gold dim_time: distinct non-NULL years with their decade, keyed 1..N by year."""
    return _warehouse(spark, source_dir).gold("dim_time")


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gold dim_region: distinct (country, area) pairs with at least one known, NULL being a value."""
    return _warehouse(spark, source_dir).gold("dim_region")


def dim_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gold dim_artist: one row per non-NULL artist key, with a display name, registry id and region."""
    return _warehouse(spark, source_dir).gold("dim_artist")


def fact_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gold fact_track: each matched track with surrogate keys; a NULL natural key gives a NULL key."""
    return _warehouse(spark, source_dir).gold("fact_track")


def fact_track_popularity(spark: SparkSession, source_dir: str, load_date: datetime.date | None = None) -> DataFrame:
    """Stored gold fact_track_popularity: popularity per track, two empty audience columns and the load date.

    The load date is the session's current date unless given.
    """
    return Warehouse.for_source(spark, source_dir, load_date).gold("fact_track_popularity")


# Landed responses ---------------------------------------------------------------

def flatten_artist_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the origin lookup file from landed artist responses; return what reads back."""
    wh = _run(spark, source_dir)
    found = responses.flatten_artist_responses(_responses(spark, source_dir, "artist_responses"))
    path = wh.write_output("artist_origins", lambda path: write_json_lines(found, path), ".jsonl")
    return spark.read.schema(schemas.ARTIST_ORIGINS).json(path)


def enrich_tracks_from_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the origin lookup from landed artist responses, match all silver tracks against it; return them."""
    wh = _run(spark, source_dir)
    found = responses.flatten_artist_responses(_responses(spark, source_dir, "artist_responses"))
    wh.origins = wh.write_output("artist_origins", lambda path: write_json_lines(found, path), ".jsonl")
    wh.build_matched()
    return wh.read_matched()


def load_origin_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the usable lines of a delivered lookup as the origin lookup, the broken ones aside; return the former."""
    wh = _run(spark, source_dir)
    parsed = wh.path("origin_lines")
    write_parquet(responses.origin_lines(read_lines(spark, table_path(source_dir, "origin_lines"))), parsed)
    lines = spark.read.parquet(parsed)
    log.info("origin lines: %s", {r["state"]: r["count"] for r in lines.groupBy("state").count().collect()})
    usable = lines.where("state = 'usable'").select(*schemas.ARTIST_ORIGINS.fieldNames())
    rejected = lines.where("state = 'rejected'").select("line")
    wh.write_output("rejected_origin_lines", lambda path: write_parquet(rejected, path))
    path = wh.write_output("artist_origins", lambda path: write_json_lines(usable, path), ".jsonl")
    return spark.read.schema(schemas.ARTIST_ORIGINS).json(path)


def apply_origin_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the published catalogue from a delivered lookup; return every track whose origin changes, old and new."""
    return origin_update.update_origins(_run(spark, source_dir), load_origin_lines(spark, source_dir))


def track_search_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per found service track in the latest good response of each batch request."""
    return responses.track_search_hits(_responses(spark, source_dir, "track_responses"))


AUDIO_FEATURES_SCHEMA = (
    "reccobeats_id string, spotify_href string, acousticness double, danceability double, "
    "energy double, instrumentalness double, liveness double, loudness double, speechiness double, "
    "tempo double, valence double, key int, mode int, payload string"
)


def flatten_feature_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the audio-feature lookup file from landed responses; return what reads back."""
    wh = _run(spark, source_dir)
    hits = responses.track_search_hits(_responses(spark, source_dir, "track_responses"))
    flat = responses.flatten_feature_responses(hits, _responses(spark, source_dir, "feature_responses"))
    path = wh.write_output("audio_features", lambda path: write_json_lines(flat, path), ".jsonl")
    return spark.read.schema(AUDIO_FEATURES_SCHEMA).json(path)


def pending_artist_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw artist names with no status-200 response yet (exact text)."""
    return responses.pending_artist_lookups(_raw(spark, source_dir),
                                            _responses(spark, source_dir, "artist_responses"))


def pending_track_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-empty raw track ids not covered by any status-200 batch request."""
    return responses.pending_track_lookups(_raw(spark, source_dir),
                                           _responses(spark, source_dir, "track_responses"))


def response_health_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and status: rows, distinct keys, NULL, unparsable and non-object bodies."""
    logs = {
        "artist": _responses(spark, source_dir, "artist_responses"),
        "track": _responses(spark, source_dir, "track_responses"),
        "feature": _responses(spark, source_dir, "feature_responses"),
    }
    return responses.response_health_report(logs)


def audio_feature_crosscheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature, how the lookup service's values differ from the catalogue's for the same tracks."""
    hits = responses.track_search_hits(_responses(spark, source_dir, "track_responses"))
    flat = responses.flatten_feature_responses(hits, _responses(spark, source_dir, "feature_responses"))
    return responses.audio_feature_crosscheck(flat, _warehouse(spark, source_dir).silver())


# Profiling ---------------------------------------------------------------------

def unparsable_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric raw column: blank values, unparsable values and (integers) fractional ones."""
    return profiling.unparsable_value_report(_raw(spark, source_dir))


def duplicate_track_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track ids on two or more raw lines, and how those lines disagree."""
    return profiling.duplicate_track_report(_raw(spark, source_dir))


def genre_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre labels that differ only by case or surrounding white space."""
    return profiling.genre_label_variants(_warehouse(spark, source_dir).silver())


def artist_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist keys shared by several raw spellings, the empty key included."""
    return profiling.artist_key_collisions(_warehouse(spark, source_dir).silver())


def same_song_multiple_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """(artist key, normalised title) pairs carried by several track ids."""
    return profiling.same_song_multiple_ids(_warehouse(spark, source_dir).silver())


def top_unmatched_artists(spark: SparkSession, source_dir: str, n: int = 200) -> DataFrame:
    """Artist keys with the most tracks and no known origin; ties by key."""
    return profiling.top_unmatched_artists(_warehouse(spark, source_dir).matched(), n)


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every track breaking the silver row contract, with its broken rules in rule order."""
    return quality.contract_violations(_warehouse(spark, source_dir).matched())


def origin_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of tracks with a known origin, by match label and by non-NULL country."""
    return quality.origin_coverage(_warehouse(spark, source_dir).matched())


def origin_coverage_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per decade (NULL is one row): tracks, matched by label, with a country, label share."""
    return analytics.origin_coverage_by_decade(_warehouse(spark, source_dir).matched())


def match_bias_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks with and without a known origin compared on popularity, features and year."""
    return analytics.match_bias_check(_warehouse(spark, source_dir).matched())


# Analytics over gold ---------------------------------------------------------------

def _gold(spark: SparkSession, source_dir: str):
    return _warehouse(spark, source_dir).gold_tables()


def catalogue_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: tracks, artists, genres, regions, year span and origin share."""
    return analytics.catalogue_overview(_gold(spark, source_dir))


def feature_popularity_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each feature with popularity, NULLs dropped pair by pair."""
    return analytics.feature_popularity_correlations(_gold(spark, source_dir))


def track_popularity_pairs(spark: SparkSession, source_dir: str, feature: str = "danceability") -> DataFrame:
    """(track_sk, x = feature, y = popularity) for tracks with both values."""
    return analytics.track_popularity_pairs(_gold(spark, source_dir), feature)


def popularity_scatter_sample(spark: SparkSession, source_dir: str, feature: str = "danceability",
                              n: int = 5000, seed: int = 42) -> DataFrame:
    """A uniform random sample of exactly min(n, eligible) (x, y) pairs; repeatable by seed."""
    return analytics.popularity_scatter_sample(_gold(spark, source_dir), feature, n, seed)


def feature_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation and pair count for every feature pair (a before b)."""
    return analytics.feature_correlation_matrix(_gold(spark, source_dir))


def popularity_band_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean features per ten-point popularity band (100 joins band 90)."""
    return analytics.popularity_band_profile(_gold(spark, source_dir))


def yearly_feature_means(spark: SparkSession, source_dir: str,
                         features: Sequence[str] = analytics.DEFAULT_YEARLY_FEATURES) -> DataFrame:
    """Mean of each chosen feature per release year, in ascending year."""
    return analytics.yearly_feature_means(_gold(spark, source_dir), features)


def yearly_feature_means_long(spark: SparkSession, source_dir: str,
                              features: Sequence[str] = analytics.DEFAULT_YEARLY_FEATURES) -> DataFrame:
    """The yearly means as (year, feature, mean) rows; NULL means are kept."""
    return analytics.yearly_feature_means_long(_gold(spark, source_dir), features)


def decade_feature_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track count and mean of each feature per release decade."""
    return analytics.decade_feature_means(_gold(spark, source_dir))


def yearly_popularity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: tracks, rated tracks, mean popularity and share of zero popularity."""
    return analytics.yearly_popularity_trend(_gold(spark, source_dir))


def distinct_artists_by_year_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks (exact) and distinct artists (HyperLogLog++ estimate) per year."""
    return analytics.distinct_artists_by_year_approx(_gold(spark, source_dir))


def country_feature_signature(spark: SparkSession, source_dir: str, feature: str = "danceability",
                              top: int = 10, min_tracks: int = 30) -> DataFrame:
    """Count and mean of one feature for the largest countries with at least ``min_tracks``."""
    return analytics.country_feature_signature(_gold(spark, source_dir), feature, top, min_tracks)


def country_profile(spark: SparkSession, source_dir: str, top: int = 10, min_tracks: int = 30) -> DataFrame:
    """All six feature means for the largest countries with at least ``min_tracks``."""
    return analytics.country_profile(_gold(spark, source_dir), top, min_tracks)


def country_genre_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks per (country, genre) and each genre's share of its country's tracks."""
    return analytics.country_genre_mix(_gold(spark, source_dir))


def genre_feature_means(spark: SparkSession, source_dir: str, feature: str = "danceability",
                        top: int = 15) -> DataFrame:
    """Count and mean of one feature for the ``top`` genres by track count, sorted by mean."""
    return analytics.genre_feature_means(_gold(spark, source_dir), feature, top)


def genre_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of all six features for the ``top`` genres by track count."""
    return analytics.genre_profile(_gold(spark, source_dir))


def genre_profile_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genre profile scaled per feature to [0, 1] across its genres."""
    return analytics.genre_profile_normalized(_gold(spark, source_dir))


def genre_feature_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per top genre and feature: non-NULL count, mean and sample standard deviation."""
    return analytics.genre_feature_dispersion(_gold(spark, source_dir))


def feature_correlations_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature-popularity correlations within each of the ``top`` genres; undefined ones omitted."""
    return analytics.feature_correlations_by_genre(_gold(spark, source_dir))


def yearly_genre_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each top genre's share of every year's tracks (share of all genres that year)."""
    return analytics.yearly_genre_share(_gold(spark, source_dir))


def popularity_quantiles_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre: rated track count and approximate popularity quartiles and 90th percentile."""
    return analytics.popularity_quantiles_by_genre(_gold(spark, source_dir))


def top_tracks_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` most popular tracks of every genre, ties by track_sk."""
    return analytics.top_tracks_per_genre(_gold(spark, source_dir))


def artist_catalogue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist: tracks, mean popularity, first and last year, distinct genres."""
    return analytics.artist_catalogue_summary(_gold(spark, source_dir))


# Models ------------------------------------------------------------------------------

def popularity_linear_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """OLS of popularity on an intercept and the features: one row per term."""
    from cadenza.plans import models

    return models.popularity_linear_model(_gold(spark, source_dir))


def genre_audio_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the six audio features predict genre, measured on held-out tracks."""
    from cadenza.plans import models

    return models.genre_audio_classifier(_gold(spark, source_dir))


# Further views ---------------------------------------------------------------------

def origin_coverage_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre label (NULL is one row): tracks, matched by label, with a country, label share."""
    return analytics.origin_coverage_by_genre(_warehouse(spark, source_dir).matched())


def country_popularity(spark: SparkSession, source_dir: str, min_tracks: int = 30) -> DataFrame:
    """Per artist country with at least ``min_tracks`` tracks: tracks, rated tracks, mean popularity."""
    return analytics.country_popularity(_gold(spark, source_dir), min_tracks)


def artist_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist keys that the registry knows as one artist, with the group's size and tracks."""
    recordings = spark.read.parquet(table_path(source_dir, "recordings"))
    return identity.artist_identity_groups(_warehouse(spark, source_dir).silver(), _origins(spark, source_dir), recordings)


def similar_tracks(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tracks that sound most like each track, nearest first."""
    from cadenza.plans import similar

    return similar.similar_tracks(_warehouse(spark, source_dir).silver(), k)


def lookup_retry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per response log: requests, keys, answered and retried keys, attempts, delay to success."""
    logs = {
        "artist": _responses(spark, source_dir, "artist_responses"),
        "track": _responses(spark, source_dir, "track_responses"),
        "feature": _responses(spark, source_dir, "feature_responses"),
    }
    return responses.lookup_retry_report(logs)


def audience_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the delivered audience counts to the stored ones; return each track's counts as periods of validity."""
    delivered = source_fingerprint(spark, source_dir, ("audience_counts",))
    folder = f"{checkpoint_root(spark)}/cadenza-audience/{delivered}"
    counts = spark.read.parquet(table_path(source_dir, "audience_counts"))
    return audience.history(audience.add_delivery(counts, folder, uuid.uuid4().hex))


def popularity_vs_audience(spark: SparkSession, source_dir: str, date: datetime.date | None = None) -> DataFrame:
    """How popularity goes with listeners and plays, as these were known at ``date``, by default the load date."""
    wh = _warehouse(spark, source_dir)
    tracks = wh.silver().select("track_id", "popularity")
    periods = audience.history(audience.daily_counts(spark.read.parquet(table_path(source_dir, "audience_counts"))))
    return audience.popularity_vs_audience(tracks, periods, date or wh.snapshot_date)


def popularity_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature: rank correlation with popularity over all tracks, and with genre and year held equal."""
    return confounders.popularity_drivers(_gold(spark, source_dir))


def country_sound_beyond_genre(spark: SparkSession, source_dir: str, min_tracks: int = 30) -> DataFrame:
    """Per country and feature: the mean, and what the genres of its tracks alone would give."""
    return confounders.country_sound_beyond_genre(_warehouse(spark, source_dir).matched(), min_tracks)


def genre_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of genres that share tracks in the raw lines."""
    return confounders.genre_overlap(_raw(spark, source_dir))


def fuzzy_artist_match(spark: SparkSession, source_dir: str, threshold: float = 0.9) -> DataFrame:
    """Tracks without a known origin, with the recording whose artist, title and duration are most like theirs."""
    recordings = spark.read.parquet(table_path(source_dir, "recordings"))
    return fuzzy_match.fuzzy_artist_match(_warehouse(spark, source_dir).matched(), recordings, threshold)
