"""Session helpers: a tuned local session for tests and the command line, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "fieldhouse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SETUP_LOCK = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session, setting a private one only in local mode.

    On a cluster the folder must be on shared storage, so an unset value is an error there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    with _SETUP_LOCK:
        return _set_checkpoint_dir(spark)


def _set_checkpoint_dir(spark: SparkSession) -> str:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="fieldhouse-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so the path can be handed to local-only tools in tests."""
    return path[len("file:"):] if path.startswith("file:") else path


def file_system(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) for a path on local disk, HDFS or an object store."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


__all__ = ["build_session", "checkpoint_dir", "fresh_work_dir", "exists", "local_path", "unique_name"]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark context.

    Executors unpickle the functions that mapInPandas, applyInPandas and pandas UDFs run, so they
    need the package; a zip of its modules is added to the context like a --py-files entry.
    """
    sc = spark.sparkContext
    if getattr(sc, "_fieldhouse_shipped", False):
        return
    with _SETUP_LOCK:
        if not getattr(sc, "_fieldhouse_shipped", False):
            _ship(sc)


def _ship(sc) -> None:
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="fieldhouse-py-"), "fieldhouse.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._fieldhouse_shipped = True


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write df once as parquet under the shared checkpoint folder and return a scan of it.

    This cuts the lineage like a reliable checkpoint, but in a single job (a checkpoint of an
    uncached plan computes it twice) and with file statistics the planner can use to size joins.
    A lost executor costs only the re-read of files on shared storage.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # naming the schema saves a job that looks for it
