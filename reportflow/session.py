"""Spark session configuration and the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

from reportflow.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Skip the _SUCCESS marker to save a storage call when write completion is tracked another way.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# These settings do not affect results. They keep large and long-running jobs stable.
CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh generates more classes than the default cache holds, and reuses them per source.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override the SQL defaults."""
    conf = SparkConf().setAll(list({**CONTEXT_SETTINGS, **(settings or {})}.items()))
    active_conf = SparkContext.getOrCreate(
        conf.setIfMissing("spark.app.name", "reportflow")
    ).getConf()
    defaults = {
        name: value
        for name, value in SQL_DEFAULTS.items()
        if not active_conf.contains(name)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting inside the ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="reportflow-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted on application exit.

    Unlike a checkpoint, a table is compressed, supports column pruning and has file-based size
    statistics. A checkpoint retains Spark's size estimate, which every self-join squares.
    """
    spark = df.sparkSession
    scratch_dir = new_folder(spark, "scratch")
    df.write.options(**NO_SUCCESS_FILE).parquet(scratch_dir)
    Folder(spark, scratch_dir).discard_at_exit()
    return spark.read.schema(df.schema).parquet(scratch_dir)
