"""Session helpers: UTC plans and shared work folders."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

TZ_KEY = "spark.sql.session.timeZone"


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run a block with one session setting changed."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def utc(spark: SparkSession):
    """Build plans with the session time zone pinned to UTC.

    Spark fixes the zone of every time expression when a DataFrame is analysed,
    so a plan built inside this block keeps UTC semantics after the block
    restores the caller's setting.
    """
    return setting(spark, TZ_KEY, "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own; a cluster must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="clickpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def saved_line(spark: SparkSession, path: str) -> str | None:
    """The line that ``save_line`` left at ``path``, or None if there is none."""
    try:
        row = spark.read.text(path).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row[0] if row else None


def save_line(spark: SparkSession, path: str, line: str) -> None:
    """Keep one line of text at ``path``, which no run has written before."""
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def hadoop_file(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path in its own form, for small work on files without a job."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where
