"""Where a run keeps its layers, and how it checks what is already stored.

Every stored layer lives below one shared folder. On a cluster that folder is
the one the session names in ``spark.checkpoint.dir``; it is also where
``DataFrame.checkpoint()`` writes, so layers and checkpoints survive the loss
of any executor. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local_session(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored layers.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). A local session with neither gets a fresh temporary folder; a
    cluster session with neither is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        # The context appends a random folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local_session(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for its layers"
        )
    # The setting is fixed once the session starts; setting the context's
    # checkpoint folder is what later calls read back.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, following :func:`checkpoint_root`."""
    checkpoint_root(spark)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = getattr(spark, "_jvm", None) or spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def _local_path(path: str) -> str | None:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else path
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on the local disk or any Hadoop file system."""
    local = _local_path(path)
    if local is not None:
        return os.path.exists(local)
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, in order; nothing for a missing one."""
    local = _local_path(path)
    if local is not None:
        return sorted(os.listdir(local)) if os.path.isdir(local) else []
    fs, hpath = _hadoop_fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def publish_folder(spark: SparkSession, staged: str, final: str) -> bool:
    """Move a finished folder into place in one step; False if ``final`` already exists.

    A rename is atomic on local disks and HDFS, so readers see either no
    folder or a complete one. When another run published first, its folder
    is kept and ``staged`` is left for the caller.
    """
    local_src, local_dst = _local_path(staged), _local_path(final)
    if local_src is not None and local_dst is not None:
        os.makedirs(os.path.dirname(local_dst.rstrip("/")), exist_ok=True)
        try:
            os.rename(local_src, local_dst)
            return True
        except OSError:
            return False
    fs, src = _hadoop_fs(spark, staged)
    _, dst = _hadoop_fs(spark, final)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest version in a folder that :func:`write_version` fills; None before the first."""
    versions = [n for n in folder_names(spark, folder) if n.startswith("v")]
    return f"{folder}/{versions[-1]}" if versions else None


def write_version(spark: SparkSession, folder: str, write: Callable[[str], None], suffix: str = "") -> str:
    """Store what ``write`` writes to the path it is given as the newest version in ``folder``; return its path.

    A version appears whole, by one rename, and replaces the one before for all who read the newest.
    Earlier versions stay for those who have started to read them.
    """
    staged = f"{folder}/unfinished-{uuid.uuid4().hex}"
    write(staged)
    while True:
        last = newest_version(spark, folder)
        number = int(last.rsplit("/", 1)[1][1:9]) + 1 if last else 1
        path = f"{folder}/v{number:08d}{suffix}"
        if publish_folder(spark, staged, path):
            return path
        if not path_exists(spark, path):
            raise OSError(f"cannot move {staged} to {path}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging copy that lost a race)."""
    local = _local_path(path)
    if local is not None:
        import shutil

        shutil.rmtree(local, ignore_errors=True)
        return
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A short id of this library's own code (Python and SQL files).

    Stored layers are tagged with it, so layers written by different code are
    never mistaken for current ones.
    """
    package = Path(__file__).resolve().parent
    h = hashlib.sha1()
    for path in sorted(package.rglob("*")):
        if path.suffix in (".py", ".sql") and path.is_file():
            h.update(str(path.relative_to(package)).encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:12]


def source_fingerprint(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> str:
    """A short id for one set of input files read by this code.

    Stored layers are reused only for exactly these inputs and this library
    version. Every file of a table counts with its name, size and modification
    time, so replacing one part file is noticed.
    """
    h = hashlib.sha1(code_fingerprint().encode())
    h.update(source_dir.rstrip("/").encode())
    for name in tables:
        files = sorted(_file_states(spark, f"{source_dir.rstrip('/')}/{name}.parquet"))
        h.update(f"{name}:{files}".encode())
    return h.hexdigest()[:16]


def _file_states(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Name, size and modification time of a file, or of every file below a folder; nothing for a missing path."""
    local = _local_path(path)
    if local is not None:
        for file in [Path(local), *Path(local).rglob("*")]:
            if file.is_file():
                about = file.stat()
                yield str(file), about.st_size, about.st_mtime_ns
        return
    fs, hpath = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            about = files.next()
            yield about.getPath().toString(), about.getLen(), about.getModificationTime()
