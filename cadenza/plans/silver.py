"""Silver: typed, keyed, one row per track; then enriched with artist origins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions.numbers import decade_of, finite, parse_decimal, round_to_int
from cadenza.functions.text import artist_key
from cadenza.operators.dedupe import keep_first_per_key
from cadenza.operators.joins import lookup_join
from cadenza.operators.ordering import first_by


def typed_tracks(bronze: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Silver columns from bronze lines with a non-NULL id, numbers read leniently.

    Text columns stay exactly as stored; ``decade`` is recomputed from the
    typed year so the two always agree. ``blank_as_null`` gives NULL instead
    of the shared empty artist key.
    """
    return _with_derived(_parsed_tracks(bronze), blank_as_null)


def _parsed_tracks(bronze: DataFrame) -> DataFrame:
    """Silver tracks without the columns that follow from others."""
    # Parse every number once, then check finiteness and round in a second
    # projection that refers to the parsed values.
    numeric = ("popularity", "year", "duration_ms", *schemas.FEATURES)
    parsed = bronze.where(F.col("track_id").isNotNull()).select(
        "track_id", "track_name", "artist_name", "genre",
        *[parse_decimal(c).alias(f"__{c}") for c in numeric],
    )
    value = {c: finite(f"__{c}") for c in numeric}
    return parsed.select(
        "track_id",
        "track_name",
        "artist_name",
        round_to_int(value["popularity"]).alias("popularity"),
        round_to_int(value["year"]).alias("year"),
        "genre",
        *[value[c].alias(c) for c in schemas.FEATURES],
        round_to_int(value["duration_ms"]).alias("duration_ms"),
    )


def _with_derived(tracks: DataFrame, blank_as_null: bool) -> DataFrame:
    """Add the artist key and the decade."""
    derived = {"artist_key": artist_key("artist_name", blank_as_null), "decade": decade_of("year")}
    return tracks.select(*[derived[c].alias(c) if c in derived else c for c in schemas.SILVER_COLUMNS])


def clean_tracks(bronze: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """One row per track id, typed: its best line (see :func:`best_lines`).

    Artist key and decade are added to the lines that are kept, so they are neither sorted nor shuffled.
    """
    return _with_derived(best_lines(_parsed_tracks(bronze)), blank_as_null)


def best_lines(typed: DataFrame) -> DataFrame:
    """Each track's most popular line (NULL popularity lowest).

    Remaining ties go to the line whose silver columns, compared in order,
    are smallest with NULLs last, so the choice never depends on file order.
    Artist key and decade follow from columns compared anyway.
    """
    order = [F.col("popularity").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in schemas.SILVER_COLUMNS if c not in ("track_id", "artist_key", "decade")
    ]
    return keep_first_per_key(typed, "track_id", order)


def artist_name_keys(raw: DataFrame) -> DataFrame:
    """Every distinct raw artist spelling with its artist key."""
    names = raw.where(F.col("artist_name").isNotNull()).select("artist_name").distinct()
    return names.select("artist_name", artist_key("artist_name").alias("artist_key"))


def origin_lookup_by_key(origins: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """The origin lookup collapsed to one row per artist key.

    Country, registry id and area are chosen independently: each is the first
    non-NULL value when the key's rows are ordered by artist_name, then
    registry id (NULLs last), then the value itself. Written as aggregates,
    so repeated lookups of a popular artist are combined before the shuffle.
    """
    keyed = origins.where(F.col("artist_name").isNotNull()).withColumn(
        "artist_key", artist_key("artist_name", blank_as_null)
    ).where(F.col("artist_key").isNotNull())
    base = [F.col("artist_name"), F.col("mb_artist_mbid").isNull(), F.col("mb_artist_mbid")]
    return keyed.groupBy("artist_key").agg(
        *[first_by(F.col(c), base + [F.col(c)]).alias(c) for c in schemas.ORIGIN_COLUMNS]
    )


def match_origins(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every silver track with its artist's origin and a match label.

    A left join on artist_key keeps the row count. The label is
    'mb_artist_key' when country or area is known, else 'no_match' (even
    when only a registry id matched). A lookup of checked small size is
    broadcast; a larger one is shuffled with artists that hold many tracks
    split across tasks (see :func:`lookup_join`).
    """
    joined = lookup_join(silver, lookup, "artist_key", "left", salt_by=["track_id"])
    return joined.select(
        *schemas.SILVER_COLUMNS, *schemas.ORIGIN_COLUMNS, match_label("country", "area").alias("match_method")
    )


def match_label(country: str, area: str) -> Column:
    """How a track with this origin matched."""
    known = F.col(country).isNotNull() | F.col(area).isNotNull()
    return F.when(known, F.lit(schemas.MATCHED_BY_KEY)).otherwise(F.lit(schemas.NO_MATCH))


def match_summary(matched: DataFrame) -> DataFrame:
    """One row: total rows, matched rows (by label) and their percentage."""
    total = F.count(F.lit(1))
    hit = F.count_if(F.col("match_method") == schemas.MATCHED_BY_KEY)
    return matched.agg(total.alias("total"), hit.alias("matched")).withColumn(
        "matched_pct",
        F.coalesce(F.try_divide(F.col("matched") * 100.0, F.col("total")), F.lit(0.0)).cast("double"),
    )
