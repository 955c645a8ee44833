"""Data-quality reports and the two gates (silver and gold).

Each report is one row computed by a single aggregation pass per table; only
that row ever reaches the driver, where the gate reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schemas


class QualityGateError(RuntimeError):
    """A gate found data that must not be published."""


def _outside(col: str, lo: float, hi: float) -> Column:
    c = F.col(col)
    return (c < lo) | (c > hi)


def popularity_violation() -> Column:
    """Popularity below 0 or above 100 (NULL and the bounds pass)."""
    return F.coalesce(_outside("popularity", 0, 100), F.lit(False))


def unit_violation(col: str) -> Column:
    """A unit feature below 0 or above 1 (NULL and the bounds pass)."""
    return F.coalesce(_outside(col, 0.0, 1.0), F.lit(False))


def any_unit_violation() -> Column:
    return F.greatest(*[unit_violation(c) for c in schemas.UNIT_FEATURES])


def silver_quality_report(matched: DataFrame) -> DataFrame:
    """One metrics row for the matched silver tracks, with the gate decision.

    ``duplicate_ids`` is rows minus distinct non-NULL ids, so each NULL id
    counts too. ``passed`` requires no NULL and no duplicate ids; range
    violations and contract failures are reported, never blocking.
    """
    total = F.count(F.lit(1))
    contract_fail = F.col("track_id").isNull() | popularity_violation() | any_unit_violation()
    report = matched.agg(
        total.alias("total_rows"),
        (total - F.count_distinct("track_id")).alias("duplicate_ids"),
        F.count_if(F.col("track_id").isNull()).alias("null_track_id"),
        F.count_if(F.col("popularity").isNull()).alias("null_popularity"),
        F.count_if(F.col("genre").isNull()).alias("null_genre"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(popularity_violation()).alias("popularity_violations"),
        F.count_if(any_unit_violation()).alias("unit_violations"),
        F.count_if(F.col("country").isNotNull()).alias("with_country"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_if(contract_fail).alias("contract_failures"),
    )
    # A second distinct count in the same aggregate would make Spark copy every row for each of them.
    report = report.crossJoin(matched.agg(F.count_distinct("genre").alias("distinct_genres")))
    pct = F.coalesce(F.try_divide(F.col("with_country") * 100.0, F.col("total_rows")), F.lit(0.0))
    passed = (F.col("null_track_id") == 0) & (F.col("duplicate_ids") == 0)
    return report.select(
        *[F.col(c).cast("long") for c in (
            "total_rows", "duplicate_ids", "null_track_id", "null_popularity", "null_genre",
            "null_year", "popularity_violations", "unit_violations", "with_country",
        )],
        pct.cast("double").alias("country_pct"),
        F.col("distinct_genres").cast("long"),
        F.col("min_year").cast("int"),
        F.col("max_year").cast("int"),
        F.col("contract_failures").cast("long"),
        passed.alias("passed"),
    )


def check_silver_gate(report_row) -> None:
    """Raise on NULL ids first, then on duplicate ids."""
    if report_row["null_track_id"]:
        raise QualityGateError(f"silver has {report_row['null_track_id']} rows with a NULL track_id")
    if report_row["duplicate_ids"]:
        raise QualityGateError(f"silver has {report_row['duplicate_ids']} duplicate track_id rows")


CONTRACT_RULES = ("track_id", "popularity", *schemas.UNIT_FEATURES)

# Types of the silver row contract's fields.
SILVER_CONTRACT_TYPES = {
    "track_id": "string", "track_name": "string", "artist_name": "string", "artist_key": "string",
    "popularity": "int", "year": "int", "genre": "string", "danceability": "double",
    "energy": "double", "valence": "double", "acousticness": "double", "loudness": "double",
    "tempo": "double", "duration_ms": "int",
}


def contract_schema_problems(df: DataFrame) -> list[str]:
    """Fields of the silver row contract that are missing or of another type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, wanted in SILVER_CONTRACT_TYPES.items():
        if name not in actual:
            problems.append(f"{name}: missing")
        elif actual[name] != wanted:
            problems.append(f"{name}: {actual[name]}, expected {wanted}")
    return problems


def contract_violations(matched: DataFrame) -> DataFrame:
    """Every track breaking the silver row contract, with its broken rules in rule order."""
    broken = F.array_compact(F.array(
        F.when(F.col("track_id").isNull(), F.lit("track_id")),
        F.when(popularity_violation(), F.lit("popularity")),
        *[F.when(unit_violation(c), F.lit(c)) for c in schemas.UNIT_FEATURES],
    ))
    return matched.select("track_id", broken.alias("broken")).where(F.size("broken") > 0)


def origin_coverage(matched: DataFrame) -> DataFrame:
    """Share of tracks with a known origin, by match label and by non-NULL country."""
    agg = matched.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("match_method") == schemas.MATCHED_BY_KEY).alias("by_label"),
        F.count_if(F.col("country").isNotNull()).alias("by_country"),
    )

    def pct(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c) * 100.0, F.col("total")), F.lit(0.0)).cast("double")

    return agg.select(
        F.col("total").cast("long"),
        F.col("by_label").cast("long"),
        pct("by_label").alias("label_pct"),
        F.col("by_country").cast("long"),
        pct("by_country").alias("country_pct"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """How many fact rows have a non-NULL ``key`` without a dimension row, counted per key first."""
    keys = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = keys.join(dim.select(key), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias(f"orphan_{key.removesuffix('_sk')}"))


def gold_load_report(gold: dict[str, DataFrame]) -> DataFrame:
    """One row of gold checks: counts, duplicate fact keys, orphans, facts with no genre.

    Region and popularity links are not checked. ``passed`` requires no
    duplicate track keys and no orphans.
    """
    fact = gold["fact_track"]

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias(name))

    fact_checks = fact.agg(
        F.count(F.lit(1)).cast("long").alias("fact_track_rows"),
        (F.count(F.lit(1)) - F.count_distinct("track_sk")).cast("long").alias("duplicate_track_sk"),
        F.count_if(F.col("genre_sk").isNull()).cast("long").alias("null_genre_sk"),
    )
    parts = [
        count_of(gold["dim_genre"], "dim_genre_rows"),
        count_of(gold["dim_time"], "dim_time_rows"),
        count_of(gold["dim_region"], "dim_region_rows"),
        count_of(gold["dim_artist"], "dim_artist_rows"),
        fact_checks,
        count_of(gold["fact_track_popularity"], "fact_popularity_rows"),
        _orphans(fact, gold["dim_artist"], "artist_sk"),
        _orphans(fact, gold["dim_genre"], "genre_sk"),
        _orphans(fact, gold["dim_time"], "time_sk"),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    passed = (
        (F.col("duplicate_track_sk") == 0) & (F.col("orphan_artist") == 0)
        & (F.col("orphan_genre") == 0) & (F.col("orphan_time") == 0)
    )
    return row.select(
        "dim_genre_rows", "dim_time_rows", "dim_region_rows", "dim_artist_rows",
        "fact_track_rows", "fact_popularity_rows", "duplicate_track_sk",
        "orphan_artist", "orphan_genre", "orphan_time", "null_genre_sk",
        passed.alias("passed"),
    )


def check_load_gate(report_row) -> None:
    """Raise on any duplicate fact key or orphan foreign key."""
    problems = [
        f"{c}={report_row[c]}"
        for c in ("duplicate_track_sk", "orphan_artist", "orphan_genre", "orphan_time")
        if report_row[c]
    ]
    if problems:
        raise QualityGateError("gold load failed: " + ", ".join(problems))
