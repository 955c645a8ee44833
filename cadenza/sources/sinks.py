"""Writers: every write fully replaces what was stored at its path before."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cadenza import schemas
from cadenza.sources.tables import NULL_MARKER
from cadenza.workspace import checkpoint_root

#: Compression of stored layers. Their random track ids hardly shrink, all the rest does.
COMPRESSION = "zstd"
#: Files of ``col=value`` folders that one task keeps open. Rows of more folders are sorted by folder first.
OPEN_FILES = 16
#: Most rows in a file of a ``col=value`` folder, so that later readers can share out a folder.
ROWS_PER_FILE = 250_000


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings of the session while the block runs; those of before hold again afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with ``df`` as Parquet, optionally in ``col=value`` folders.

    Static overwrite is forced so a rerun also removes partitions the new data
    no longer has. A NULL partition value gets its own folder. Rows go straight to the
    open file of their folder; sorting them by folder would send large tasks to disk.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if not partition_by:
        writer.parquet(path)
        return
    with session_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*partition_by).parquet(path)


def stored_copy(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and read from a run folder; compressed, unlike a checkpoint."""
    path = f"{checkpoint_root(df.sparkSession)}/cadenza-runs/{uuid.uuid4().hex}/rows"
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with UTF-8 JSON Lines, one object per row, NULL fields kept."""
    (df.write.mode("overwrite")
       .option("ignoreNullFields", False)
       .option("encoding", "UTF-8")
       .json(path))


CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    # Keep surrounding spaces; the writer trims them by default.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # NULL is an empty field, '' is a quoted empty field, so both survive a round trip.
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with headed CSV that reads back unchanged.

    ``single_file`` writes one file through one task; use it only for inputs
    of a bounded size.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_back(spark, path: str, schema=schemas.RAW_TRACKS):
    """Read a CSV written by :func:`write_csv` with ``schema``: NULL and '' both survive."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
