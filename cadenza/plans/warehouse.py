"""The stored layers of one catalogue, and the stage steps that replace them.

Layers live under one root: ``bronze/`` (partitioned by decade), ``silver/``,
``matched/<gold version before it>/``, ``gold/<version>/<table>/`` and ``reports/``. Each step reads the stored
output of the step before it, never a recomputation, so any step can be
restarted alone after a stop, and every rerun replaces its layer whole.

The gold tables belong together, so a load writes them into a folder of its own and then
publishes them as the next version by one rename. Until then, and after a load that stopped
halfway, readers see the version before. Whoever has started to read a version keeps it.

An update of a part of the catalogue (see :mod:`cadenza.plans.origin_update`) publishes a version that holds only the
tables it changed, the matched tracks among them. The other tables are those of the versions before.
"""

from __future__ import annotations

import hashlib
import logging
import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.plans import bronze as bronze_plan
from cadenza.plans import gold as gold_plan
from cadenza.plans import quality
from cadenza.plans import silver as silver_plan
from cadenza.sources.sinks import COMPRESSION, session_settings, write_parquet
from cadenza.sources.tables import read_artist_origins, read_raw_tracks, table_path
from cadenza.workspace import (
    checkpoint_root,
    folder_names,
    is_complete,
    newest_version,
    publish_folder,
    remove_own_folder,
    source_fingerprint,
    write_version,
)

log = logging.getLogger(__name__)

# Both facts are bucketed on this key with the same bucket count, so joining
# them (as most popularity questions do) needs no shuffle of either side.
FACT_KEY = "track_sk"
BUCKETED_FACTS = ("fact_track", "fact_track_popularity")
# Version of the stored layout; bumped whenever stored layers change shape, so
# layers written by an older version are never read as current ones.
LAYOUT_VERSION = "v4"
# Aim for about this many fact rows per bucket, between the session's core
# count and an upper bound on the number of buckets.
ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 16_384
# Bytes of stored bronze that one task of the silver step reads. They hold about half a million lines, which
# the task sorts in memory.
SILVER_SPLIT = 32 << 20
# First letter of the folder of each published gold version; a number follows.
GOLD_VERSION = "v"
# Name of the matched tracks within a gold version that replaced them as well.
MATCHED_IN_GOLD = "matched_tracks"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than the session has cores.

    A small file stored as one row group is read by one task, which would
    leave every core but one idle until the first shuffle. Inputs with at
    least as many splits as cores (any large input) are returned unchanged,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Shared warehouses whose published folder turned out incomplete, mapped to the
# complete copy this process built instead.
_REPLACEMENT_ROOTS: dict[str, str] = {}


def run_together(*steps: Callable[[], None]) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure.

    Small jobs (a dimension of a few hundred rows) leave most of a cluster
    idle; submitting independent ones together lets the scheduler fill it.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


class MissingLayerError(RuntimeError):
    """A step was started before the layer it reads was stored."""


@dataclass
class Warehouse:
    """Paths and steps of one catalogue run.

    ``raw_tracks`` is the landed track lines (Parquet, or headed CSV with
    ``raw_format='csv'`` or a ``.csv`` path); ``origins`` the optional
    artist-origin lookup (JSON Lines or Parquet); ``snapshot_date`` the load
    date of the popularity fact (default: today).
    """

    spark: SparkSession
    root: str
    raw_tracks: str
    origins: str | None = None
    snapshot_date: object = None
    raw_format: str | None = None
    # Built whole in a staging folder and published by one rename (shared warehouses).
    staged: bool = False
    # Where layers this warehouse has not stored itself are read from.
    upstream: "Warehouse | None" = None
    # The version of the gold tables to read or write; by default the last one published.
    gold_folder: str | None = None
    # Where worklists, lookup files and exports go, each in a folder of its own; by default below the root.
    outputs: str | None = None

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, snapshot_date: object = None, **kwargs) -> "Warehouse":
        """The shared, read-only warehouse for the tables in ``source_dir``.

        It lives under the shared checkpoint folder, in a folder named by a
        fingerprint of the input files and of this library, so its layers are
        reused only for exactly those inputs and this code. It is built whole
        on first use and published in one step, so concurrent runs never see
        a half-written layer. The load date (by default the session's current
        one) is put in when the popularity fact is read, so a new date rebuilds nothing.
        """
        tag = source_fingerprint(spark, source_dir, ("raw_tracks", "artist_origins"))
        load_date = snapshot_date or spark.sql("SELECT current_date()").first()[0]
        root = f"{checkpoint_root(spark)}/cadenza-warehouse/{LAYOUT_VERSION}/{tag}"
        root = _REPLACEMENT_ROOTS.get(root, root)
        return cls(
            spark=spark,
            root=root,
            raw_tracks=table_path(source_dir, "raw_tracks"),
            origins=table_path(source_dir, "artist_origins"),
            snapshot_date=load_date,
            staged=True,
            **kwargs,
        )

    @classmethod
    def private_run(cls, spark: SparkSession, source_dir: str, **kwargs) -> "Warehouse":
        """A fresh warehouse for one run over ``source_dir``.

        It writes only its own folder. Layers it has not stored itself are
        read from the shared warehouse of the same inputs, so a stage can run
        alone from the stored output of the stage before it. What other programs
        read (worklists, lookup files) goes to one fixed folder for each ``source_dir``.
        """
        shared = cls.for_source(spark, source_dir)
        root = f"{checkpoint_root(spark)}/cadenza-runs/{uuid.uuid4().hex}"
        source = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
        outputs = f"{checkpoint_root(spark)}/cadenza-outputs/{source}"
        return replace(shared, root=root, staged=False, upstream=shared, outputs=outputs, **kwargs)

    # Paths ---------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_path(self) -> str:
        return self.path("bronze")

    @property
    def silver_path(self) -> str:
        return self.path("silver")

    @property
    def matched_path(self) -> str:
        """The newest matched tracks: those of the last match, or those that a gold version has replaced since."""
        found = [(v, 0, self.path("gold", v, MATCHED_IN_GOLD)) for v in self.gold_versions()]
        found += [(v, 1, self.path("matched", v)) for v in folder_names(self.spark, self.path("matched"))]
        stored = (path for _, _, path in sorted(found, reverse=True) if self._stored(path))
        return next(stored, self.path("matched", "none"))

    def gold_versions(self) -> list[str]:
        """Names of the published versions of the gold tables, oldest first."""
        return [n for n in folder_names(self.spark, self.path("gold")) if n.startswith(GOLD_VERSION)]

    def pinned(self) -> "Warehouse":
        """This warehouse, reading the gold version that is the last one now."""
        versions = self.gold_versions()
        return replace(self, gold_folder=self.path("gold", versions[-1])) if versions and not self.gold_folder else self

    @property
    def version_folder(self) -> str:
        """The folder of the gold version that is read or written."""
        return self.pinned().gold_folder or self.path("gold", "none")

    def gold_path(self, table: str) -> str:
        """Where a table of this gold version lies: in its own folder, or in that of the last version that changed it."""
        own = self.version_folder
        version = own.rsplit("/", 1)[1]
        if version.startswith(GOLD_VERSION) and not self._stored(f"{own}/{table}"):
            for earlier in reversed([v for v in self.gold_versions() if v < version]):
                if self._stored(self.path("gold", earlier, table)):
                    return self.path("gold", earlier, table)
        return f"{own}/{table}"

    def report_path(self, name: str) -> str:
        return self.path("reports", name)

    # Files for other programs ---------------------------------------------
    def output_folder(self, name: str) -> str:
        """The fixed folder of an output; its newest version is the current one."""
        return f"{self.outputs or self.path('outputs')}/{name}"

    def write_output(self, name: str, write: Callable[[str], None], suffix: str = "") -> str:
        """Replace an output by what ``write`` writes; return the path of the new version."""
        return write_version(self.spark, self.output_folder(name), write, suffix)

    # Reading stored layers ------------------------------------------------
    def _stored(self, path: str) -> bool:
        return is_complete(self.spark, path)

    def _from_upstream(self, what: str) -> "Warehouse":
        if self.upstream is None:
            raise MissingLayerError(f"no stored {what} under {self.root}")
        self.upstream.ensure_built()
        return self.upstream

    def read_bronze(self) -> DataFrame:
        if not self._stored(self.bronze_path):
            return self._from_upstream("bronze").read_bronze()
        return self.spark.read.schema(schemas.BRONZE).parquet(self.bronze_path)

    def read_silver(self) -> DataFrame:
        if not self._stored(self.silver_path):
            return self._from_upstream("silver").read_silver()
        return self.spark.read.parquet(self.silver_path)

    def read_matched(self) -> DataFrame:
        if not self._stored(self.matched_path):
            return self._from_upstream("matched tracks").read_matched()
        return self.spark.read.parquet(self.matched_path)

    def read_gold(self, table: str) -> DataFrame:
        path = self.gold_path(table)
        if not self._stored(path):
            return self._from_upstream(f"gold table {table}").read_gold(table)
        if table not in BUCKETED_FACTS:
            return self.spark.read.parquet(path)
        fact = self.pinned()._bucketed_fact(table)
        if self.staged and table == "fact_track_popularity":
            return fact.withColumn("snapshot_date", F.lit(self.snapshot_date).cast("date"))
        return fact

    # Bucketed facts -------------------------------------------------------
    @property
    def catalog_database(self) -> str:
        """The catalogue database holding the bucketed fact tables of this gold version."""
        return "cadenza_" + hashlib.sha1(self.version_folder.encode()).hexdigest()[:12]

    def _ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.catalog_database} LOCATION '{self.path('catalog')}'"
        )

    def fact_buckets(self, rows: int) -> int:
        """Bucket count for facts of ``rows`` rows."""
        cores = self.spark.sparkContext.defaultParallelism
        return max(cores, min(MAX_BUCKETS, math.ceil(rows / ROWS_PER_BUCKET)))

    def stored_buckets(self) -> int:
        """Bucket count of the stored facts."""
        path = self.gold_path("_fact_layout")
        if not self._stored(path):
            return self._from_upstream("fact layout").stored_buckets()
        return self.spark.read.json(path).first()["buckets"]

    def write_layout(self, buckets: int) -> None:
        layout = self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1)
        layout.write.mode("overwrite").json(self.gold_path("_fact_layout"))

    def write_bucketed_fact(self, df: DataFrame, table: str, buckets: int) -> None:
        """Replace a fact as a table bucketed and sorted on track_sk, one file per bucket."""
        self._ensure_database()
        (df.repartition(buckets, FACT_KEY).write.mode("overwrite")
           .bucketBy(buckets, FACT_KEY).sortBy(FACT_KEY)
           .option("path", self.gold_path(table)).option("compression", COMPRESSION)
           .saveAsTable(f"{self.catalog_database}.{table}"))

    def _bucketed_fact(self, table: str) -> DataFrame:
        """A stored fact as its bucketed table, declared over its files if this session lacks it."""
        name = f"{self.catalog_database}.{table}"
        path = self.gold_path(table)
        buckets = self.stored_buckets()
        declared = self.spark.catalog.tableExists(name)
        if declared:
            about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
            if about is None or int(about["data_type"]) != buckets:
                # Another session replaced the files with another layout. The table is
                # external, so dropping its declaration leaves the files.
                self.spark.sql(f"DROP TABLE {name}")
                declared = False
        if not declared:
            schema = self.spark.read.parquet(path).schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self._ensure_database()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                f"CLUSTERED BY ({FACT_KEY}) SORTED BY ({FACT_KEY}) INTO {buckets} BUCKETS "
                f"LOCATION '{path}'"
            )
        else:
            # Another process may have replaced the files since this session listed them.
            self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def read_gold_tables(self) -> dict[str, DataFrame]:
        """All six tables, of one version."""
        own = self.pinned()
        return {t: own.read_gold(t) for t in schemas.GOLD_TABLES}

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.report_path(name))

    # Stored layers, built when missing -----------------------------------
    def complete(self) -> bool:
        """True when every layer up to the gold tables is stored here."""
        return (self._stored(self.bronze_path) and self._stored(self.silver_path)
                and self._stored(self.matched_path) and self.gold_stored())

    def ensure_built(self) -> None:
        """Store every layer, bronze to gold, unless already stored.

        A staged warehouse is built in a private staging folder and moved into
        place in one rename; if another run published first, its copy is used.
        The silver and load gates apply as in a full run.
        """
        if self.complete():
            return
        if not self.staged:
            self.matched()
            if not self.gold_stored():
                self.build_gold()
            return
        staging = replace(self, root=f"{self.root}.staging-{uuid.uuid4().hex}", staged=False)
        try:
            staging.ingest_bronze()
            staging.build_silver()
            staging.build_matched()
            staging.write_quality_report(enforce=True)
            staging.build_gold(publish=False)
            staging.write_load_report(enforce=True)
        except Exception:
            staging.forget_tables()
            remove_own_folder(self.spark, staging.root)
            raise
        staging.forget_tables()
        if publish_folder(self.spark, staging.root, self.root):
            return
        if self.complete():
            remove_own_folder(self.spark, staging.root)
            return
        # Something other than a finished build sits at the published path;
        # it is not ours to remove, so this process keeps its own copy.
        log.warning("incomplete warehouse at %s; using %s", self.root, staging.root)
        _REPLACEMENT_ROOTS[self.root] = staging.root
        self.root = staging.root

    def _check_writable(self) -> None:
        if self.staged:
            raise RuntimeError(
                "a shared warehouse is built whole by ensure_built(); write steps through "
                "Warehouse.private_run or a warehouse of your own"
            )

    def forget_tables(self) -> None:
        """Drop this warehouse's fact tables from the catalogue (their files stay)."""
        for table in BUCKETED_FACTS:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_database}.{table}")

    def bronze(self) -> DataFrame:
        if self.staged:
            self.ensure_built()
        elif not self._stored(self.bronze_path) and self.upstream is None:
            self.ingest_bronze()
        return self.read_bronze()

    def silver(self) -> DataFrame:
        if self.staged:
            self.ensure_built()
        elif not self._stored(self.silver_path) and self.upstream is None:
            self.bronze()
            self.build_silver()
        return self.read_silver()

    def matched(self) -> DataFrame:
        if self.staged:
            self.ensure_built()
        elif not self._stored(self.matched_path) and self.upstream is None:
            self.silver()
            self.build_matched()
        return self.read_matched()

    def gold(self, table: str) -> DataFrame:
        return self.gold_tables()[table]

    def gold_stored(self) -> bool:
        """True when a version of the gold tables is published; versions are published whole."""
        return bool(self.gold_versions())

    def gold_tables(self) -> dict[str, DataFrame]:
        """The six stored gold tables, built from matched tracks when any is missing."""
        if self.staged:
            self.ensure_built()
        elif not self.gold_stored() and self.upstream is None:
            self.matched()
            self.build_gold()
        return self.read_gold_tables()

    # Steps -----------------------------------------------------------------
    def ingest_bronze(self) -> int:
        """Land every raw line as bronze, replacing any earlier bronze; return its row count."""
        self._check_writable()
        raw = spread_small_input(read_raw_tracks(self.spark, self.raw_tracks, self.raw_format))
        write_parquet(bronze_plan.to_bronze(raw), self.bronze_path, partition_by=["decade"])
        n = self.read_bronze().count()
        log.info("bronze: %d rows at %s", n, self.bronze_path)
        return n

    def build_silver(self) -> None:
        """Silver tracks from stored bronze."""
        self._check_writable()
        with session_settings(self.spark, {"spark.sql.files.maxPartitionBytes": str(SILVER_SPLIT)}):
            write_parquet(silver_plan.clean_tracks(self.read_bronze()), self.silver_path)
        log.info("silver stored at %s", self.silver_path)

    def build_matched(self):
        """Matched tracks from stored silver and the (optional) origins file.

        Returns the one-row summary: total, matched and their percentage.
        """
        self._check_writable()
        lookup = silver_plan.origin_lookup_by_key(read_artist_origins(self.spark, self.origins))
        path = self.path("matched", f"{GOLD_VERSION}{self.last_version():08d}")
        write_parquet(silver_plan.match_origins(self.read_silver(), lookup), path)
        summary = silver_plan.match_summary(self.read_matched()).first()
        log.info("matched: %s of %s tracks (%.2f%%)", summary["matched"], summary["total"],
                 summary["matched_pct"])
        return summary

    def write_quality_report(self, enforce: bool = True):
        """Store the silver quality report, then apply its gate."""
        self._check_writable()
        path = self.report_path("silver_quality")
        write_parquet(quality.silver_quality_report(self.read_matched()), path)
        row = self.spark.read.parquet(path).first()
        if enforce:
            quality.check_silver_gate(row)
        return row

    def build_gold(self, publish: bool = True) -> None:
        """Build the six gold tables from stored matched tracks and publish them as the next version.

        With ``publish``, each table also becomes a temporary view under its own name.
        """
        new = self.new_version()
        new._write_gold(self.read_matched())
        while not self.publish_version(new, after=self.last_version()):
            pass  # another load has published its version first
        if publish:
            self.publish()

    def last_version(self) -> int:
        """Number of the last published gold version; 0 before the first."""
        return int(([f"{GOLD_VERSION}0"] + self.gold_versions())[-1][1:])

    def new_version(self) -> "Warehouse":
        """This warehouse, writing its gold tables into a folder that no reader sees yet."""
        self._check_writable()
        return replace(self, gold_folder=self.path("gold", f"unfinished-{uuid.uuid4().hex}"))

    def publish_version(self, new: "Warehouse", after: int) -> bool:
        """Publish what ``new`` has written as the version that follows number ``after``; False if that one exists."""
        new.forget_tables()
        return publish_folder(self.spark, new.version_folder, self.path("gold", f"{GOLD_VERSION}{after + 1:08d}"))

    def _write_gold(self, matched: DataFrame) -> None:
        """Store the six tables in this version's folder.

        Dimensions are stored first and the facts join the stored dimensions,
        so each table is read from disk with exact size statistics. Both facts
        are bucketed on track_sk with one bucket count, so their join needs no
        shuffle.
        """
        buckets = self.fact_buckets(matched.count())
        run_together(
            lambda: self.write_layout(buckets),
            lambda: write_parquet(gold_plan.dim_genre(matched), self.gold_path("dim_genre")),
            lambda: write_parquet(gold_plan.dim_time(matched), self.gold_path("dim_time")),
            lambda: write_parquet(gold_plan.dim_region(matched), self.gold_path("dim_region")),
        )
        write_parquet(gold_plan.dim_artist(matched, self.read_gold("dim_region")),
                      self.gold_path("dim_artist"))
        fact = gold_plan.fact_track(matched, self.read_gold("dim_artist"),
                                    self.read_gold("dim_genre"), self.read_gold("dim_time"))
        popularity = gold_plan.fact_track_popularity(matched, self.snapshot_date)
        run_together(
            lambda: self.write_bucketed_fact(fact, "fact_track", buckets),
            lambda: self.write_bucketed_fact(popularity, "fact_track_popularity", buckets),
        )

    def publish(self) -> None:
        """Register the stored gold tables as temporary views under their own names."""
        for name, table in self.read_gold_tables().items():
            table.createOrReplaceTempView(name)

    def write_load_report(self, enforce: bool = True):
        """Store the gold load report, then apply its gate."""
        self._check_writable()
        path = self.report_path("gold_load")
        write_parquet(quality.gold_load_report(self.read_gold_tables()), path)
        row = self.spark.read.parquet(path).first()
        if enforce:
            quality.check_load_gate(row)
        return row

    def gold_counts(self) -> DataFrame:
        """(table_name, row_count) of the stored gold tables."""
        return quality.table_counts(self.read_gold_tables())


def newest_output(spark: SparkSession, source_dir: str, name: str) -> str | None:
    """Path of the newest version of an output that a job over ``source_dir`` has written; None before the first.

    Names: artist_names and track_batches (worklists), artist_origins and audio_features (lookup files),
    rejected_origin_lines, track_sample_csv.
    """
    return newest_version(spark, Warehouse.private_run(spark, source_dir).output_folder(name))
