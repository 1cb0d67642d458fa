"""Shared plumbing for the streaming jobs: file-stream sources and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from fieldhouse.session import fresh_work_dir, is_dir, ship_package
from fieldhouse.sources.tables import read_table


def file_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of one table: the files of a <name>.parquet folder, or a single
    <name>.parquet file in folder.

    The schema comes from the table itself; landing times without a zone become session TIMESTAMPs.
    """
    ship_package(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    if any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        df = df.select(*[F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
                         else F.col(f.name) for f in df.schema.fields])
    return df


def run_folders(spark: SparkSession, purpose: str, out_dir: str | None) -> tuple[str, str]:
    """(output folder, checkpoint folder); fresh ones under the shared checkpoint folder when not given."""
    base = (out_dir or fresh_work_dir(spark, purpose)).rstrip("/")
    return f"{base}/output", f"{base}/progress"


def static_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
