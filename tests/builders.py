"""Small hand-made input tables for edge-case tests (all values are made up)."""

from __future__ import annotations

import re
import unicodedata

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cadenza import schemas
from cadenza.plans.warehouse import Warehouse
from cadenza.sources.sinks import write_parquet

DEFAULT_LINE = {
    "artist_name": "Some Artist", "track_name": "Some Title", "popularity": "50", "year": "2010",
    "genre": "pop", "danceability": "0.5", "energy": "0.5", "key": "1", "loudness": "-5.0",
    "mode": "1", "speechiness": "0.05", "acousticness": "0.5", "instrumentalness": "0.0",
    "liveness": "0.1", "valence": "0.5", "tempo": "120.0", "duration_ms": "200000",
    "time_signature": "4",
}


def raw_lines(spark: SparkSession, lines: list[dict]) -> DataFrame:
    """Raw track lines; unspecified fields take DEFAULT_LINE values, row_index counts up."""
    rows = []
    for i, line in enumerate(lines):
        full = dict(DEFAULT_LINE, **line)
        full.setdefault("row_index", i)
        rows.append(tuple(full.get(c) for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(rows, schemas.RAW_TRACKS)


def origin_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = schemas.ARTIST_ORIGINS.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.ARTIST_ORIGINS)


def warehouse(spark: SparkSession, folder: str, lines: list[dict], origins: list[dict] | None,
              snapshot_date: str = "2026-01-01") -> Warehouse:
    """A warehouse over hand-made inputs written to ``folder``; ``origins=None`` means no file."""
    write_parquet(raw_lines(spark, lines), f"{folder}/in/raw_tracks.parquet")
    origins_path = f"{folder}/in/artist_origins.parquet"
    if origins is not None:
        write_parquet(origin_rows(spark, origins), origins_path)
    return Warehouse(spark=spark, root=f"{folder}/wh", raw_tracks=f"{folder}/in/raw_tracks.parquet",
                     origins=origins_path, snapshot_date=snapshot_date)


def plain_name_key(name: str | None) -> str | None:
    """The key of an artist or track name, read step by step in plain Python."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    s = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")).lower()
    s = re.sub(r"[(\[][^\n]*?[)\]]", " ", s)
    return re.sub(r"[^a-z0-9]+", " ", s).strip(" ")


def connect_duckdb() -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the function that the reference SQL calls."""
    con = duckdb.connect()
    con.create_function("name_key", plain_name_key, ["VARCHAR"], "VARCHAR", null_handling="special")
    return con
