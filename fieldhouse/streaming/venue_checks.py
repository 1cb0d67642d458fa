"""The two venue-name tests kept current while venue records keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators.snapshots import SnapshotTable
from fieldhouse.streaming.common import file_stream, run_folders


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """(check_name, failures, passed) from per-name row counts (a null name is its own group)."""
    totals = counts.agg(
        F.count_if(F.col("stadium_name").isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("stadium_name").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("not_null"),
    )
    rows = totals.select(F.expr("stack(2, 'unique', `unique`, 'not_null', `not_null`) AS (check_name, failures)"))
    return rows.select(F.col("check_name").cast("string"), F.col("failures").cast("bigint"),
                       (F.col("failures") == 0).alias("passed"))


def run_venue_checks(spark: SparkSession, venues_dir: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Process every venue file that has arrived; the per-name counts are the streaming state."""
    output, progress = run_folders(spark, "venue-checks", out_dir)
    store = SnapshotTable(spark, output)
    counts = file_stream(spark, venues_dir, "venues", max_files_per_trigger).groupBy("stadium_name").agg(
        F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(summary_from_counts(batch), batch_id)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", progress).trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def stream_venue_checks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the venue table's files and return the current test report; before any
    venue row has arrived both tests pass."""
    report = run_venue_checks(spark, tables_dir, out_dir).read()
    if report is None:
        report = summary_from_counts(spark.createDataFrame([], "stadium_name string, n bigint"))
    return report
