"""Session settings, the shared working folder and stored intermediate tables.

Jobs that store a table (the merged panel, fitted state, reports) write under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a
shared, durable location. A local session without one gets a fresh temporary
folder; a cluster session without one is an error, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast), UTC timestamps and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stayline", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_own_folders: dict[str, str] = {}


def workspace(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    It is the configured ``spark.checkpoint.dir`` itself, so a later session with
    the same setting finds what an earlier one stored. Only a session on this
    machine may go without the setting; it then gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stayline jobs")
    if sc.applicationId not in _own_folders:
        _own_folders[sc.applicationId] = tempfile.mkdtemp(prefix="stayline-")
    return _own_folders[sc.applicationId]


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short hash of the input files (path, size, modification time).

    Stored tables are keyed by it, so a changed input never reuses a stale table.
    """
    h = hashlib.sha1()
    for path in paths:
        p, fs = _fs(spark, path)
        statuses = fs.listStatus(p) if fs.getFileStatus(p).isDirectory() else [fs.getFileStatus(p)]
        for st in sorted(statuses, key=lambda s: str(s.getPath())):
            h.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}\n".encode())
    return h.hexdigest()[:16]


def source_key(spark: SparkSession, path: str) -> str:
    """A short hash of where ``path`` lies, whatever it holds.

    Stores and streams that follow a growing source are named by it, so new data
    continues them instead of starting afresh.
    """
    p, fs = _fs(spark, path)
    return hashlib.sha1(fs.makeQualified(p).toString().encode()).hexdigest()[:16]


def table_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """Location of a stored table derived from ``inputs``."""
    return f"{workspace(spark)}/tables/{name}-{input_fingerprint(spark, *inputs)}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a finished write (with its ``_SUCCESS`` marker) is at ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as Parquet at ``path`` unless a complete copy is already there.

    The data goes to a fresh sibling folder first and is renamed into place, so a
    reader never sees a half-written table and a restarted job simply redoes the
    write. Returns True when this call wrote the table.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return False
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    src, fs = _fs(spark, staging)
    dst, _ = _fs(spark, path)
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)  # another job finished the same table first; drop our copy
        return False
    return True


_open_blocks: list[list[str]] = []  # folders made within each open ``temporary_tables``


def stage_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, deleted at the end of an enclosing ``temporary_tables``."""
    path = f"{workspace(spark)}/stages/{name}-{uuid.uuid4().hex}"
    if _open_blocks:
        _open_blocks[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the intermediate tables of the jobs called within, also after an error.

    Results are lazy and read these tables, so write or collect them inside the block:

        with temporary_tables(spark):
            some_job(spark, folder).write.parquet(target)
    """
    made: list[str] = []
    _open_blocks.append(made)
    try:
        yield
    finally:
        _open_blocks.remove(made)
        for folder in made:
            path, fs = _fs(spark, folder)
            fs.delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` evaluated once, written to a fresh folder and read back.

    Everything derived from the result sees the same rows, also where an expression
    depends on how the rows were partitioned."""
    path = stage_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
