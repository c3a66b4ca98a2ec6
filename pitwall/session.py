"""Session helpers: a configured SparkSession, scoped settings and shared scratch space.

Scratch space always lives under the folder the cluster names in ``spark.checkpoint.dir``,
because that folder is shared storage on a cluster and survives the loss of an executor.
A local folder is only created when the setting is missing, as in unit tests.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Settings every job of this library expects; they are also safe defaults for callers.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "pitwall", **extra: str) -> SparkSession:
    """Create (or fetch) a session with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {
        **DEFAULT_SETTINGS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **extra,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a block and restore the caller's values."""
    previous = {}
    for key, value in values.items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    one_machine = sc.master.startswith("local") and not sc.master.startswith("local-cluster")
    if not configured and not one_machine:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a path pattern (with ``*`` wildcards) matches anything."""
    fs, hpath = _hadoop_path(spark, pattern)
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    For inputs read several times by one plan (a rank reads its input three times), so the
    upstream scan and aggregation run once, and a lost executor recomputes nothing above it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
