"""Readers for the catalogue's inputs, always with explicit schemas."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza import schemas


# A private-use character no catalogue field holds. Reading with it as the NULL
# marker leaves Spark's parser to map only the unquoted empty field to NULL,
# so a quoted empty field reads back as ''.
NULL_MARKER = "\ue000"


def table_path(source_dir: str, name: str) -> str:
    """Location of input table ``name`` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _format_of(path: str) -> str:
    lowered = re.sub(r"[.](gz|bz2|zst|lz4|snappy)$", "", path.lower().rstrip("/"))
    if lowered.endswith(".csv"):
        return "csv"
    if lowered.endswith((".jsonl", ".json", ".ndjson")):
        return "json"
    return "parquet"


def read_raw_tracks_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Raw catalogue lines from one headed CSV file or a folder of them, every field as text.

    Doubled quotes inside quoted fields are escapes, and a quoted empty field is '' rather
    than NULL. ``multiline`` lets a quoted title hold line breaks; it also stops Spark from
    splitting one file across tasks, so turn it off for large files known to be single-line.
    Columns are found by each file's own header, in any order; the unnamed one is
    ``row_index``, and unknown ones are left out. A missing file or column is an error.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=multiline, nullValue=NULL_MARKER, emptyValue="")
    with ThreadPoolExecutor(8) as pool:
        files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
        headers = list(pool.map(lambda f: tuple(reader.csv(f).columns), files))
    alike = defaultdict(list)
    for file, header in zip(files, headers):
        alike[header].append(file)
    return reduce(DataFrame.unionByName, (_raw_columns(reader.csv(same)) for same in alike.values()))


def _raw_columns(lines: DataFrame) -> DataFrame:
    unnamed = [c for c in lines.columns if re.fullmatch(r"_c[0-9]+", c)]
    if "row_index" not in lines.columns and len(unnamed) == 1:
        lines = lines.withColumnRenamed(unnamed[0], "row_index")
    return lines.select(*(F.col(f.name).cast(f.dataType) for f in schemas.RAW_TRACKS.fields))


def read_raw_tracks(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw catalogue lines from Parquet or headed CSV; a missing input is an error.

    ``fmt`` is 'parquet' or 'csv'; by default a path ending in ``.csv`` is CSV.
    """
    if (fmt or _format_of(path)) == "csv":
        return read_raw_tracks_csv(spark, path)
    return spark.read.schema(schemas.RAW_TRACKS).parquet(path)


def read_optional(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """Rows of an optional input; a missing path gives an empty table of ``schema``.

    JSON Lines and Parquet are accepted. An empty JSON Lines file also gives an
    empty table, because the schema is given rather than inferred.
    """
    empty = spark.createDataFrame([], schema)
    if path is None:
        return empty
    reader = spark.read.schema(schema)
    try:
        if _format_of(path) == "json":
            return reader.json(path)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty
        raise


def read_artist_origins(spark: SparkSession, path: str | None) -> DataFrame:
    """The artist-origin lookup (JSON Lines or Parquet); optional."""
    return read_optional(spark, path, schemas.ARTIST_ORIGINS)


def _allow_repeated_names(spark: SparkSession) -> None:
    """Let this session parse JSON objects in which a name repeats; they are valid, and the last value counts.

    Spark reads the setting when a query runs, so it stays on for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered JSON Lines, kept as one text each in column ``line``."""
    _allow_repeated_names(spark)
    return spark.read.schema("line string").parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """A log of landed web-service responses: request_key, fetched_at, status, body."""
    _allow_repeated_names(spark)
    if _format_of(path) == "json":
        return spark.read.schema(schemas.RESPONSES).json(path)
    return spark.read.schema(schemas.RESPONSES).parquet(path)
