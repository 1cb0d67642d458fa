"""The season game table kept current while page fetches keep landing.

Each micro-batch parses its own fetches and adds their rows to a store as one version, so its cost does
not grow with the store, and a batch replayed after a restart finds its version there. Readers see only
the rows of each URL's latest fetch, whatever order fetches landed in. The typed game table is projected
from those rows with the same code as the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.functions.names import snake_name
from fieldhouse.operators.snapshots import SnapshotTable
from fieldhouse.plans.pages import games_from_rows
from fieldhouse.sources.html_tables import NAMED_SCHEMA, named_table_rows
from fieldhouse.sources.page_archive import in_range, latest_fetch
from fieldhouse.streaming.common import file_stream, run_folders


class PageStores:
    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.rows = SnapshotTable(spark, f"{output}/rows", ["page_url", "fetched_at", "row_number"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.rows.versions():
            return
        # A fetch that lands twice within one batch counts once.
        fetches = latest_fetch(in_range(batch).dropDuplicates(["page_url", "fetched_at"]))
        self.rows.append(named_table_rows(fetches, rename=snake_name).withColumn("batch", F.lit(batch_id)), batch_id)

    def latest_rows(self) -> DataFrame:
        """The parsed rows, or the reject, of each URL's latest fetch; of one that landed in two batches, one copy."""
        rows = self.rows.read_all()
        if rows is None:
            return self.spark.createDataFrame([], NAMED_SCHEMA)
        latest = rows.groupBy("page_url").agg(F.max(F.struct("fetched_at", "batch")).alias("latest")).select(
            "page_url", "latest.fetched_at", "latest.batch")
        return rows.join(latest, ["page_url", "fetched_at", "batch"], "left_semi").drop("batch")

    def games(self) -> DataFrame:
        return games_from_rows(self.latest_rows().where(F.col("error").isNull()))


def run_page_ingest(spark: SparkSession, pages_dir: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Process every page file that has arrived in pages_dir, resuming from earlier progress."""
    output, progress = run_folders(spark, "page-ingest", out_dir)
    stores = PageStores(spark, output)
    stream = file_stream(spark, pages_dir, "season_pages", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(stores.apply).option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stores


def stream_page_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the page table's files and return the current season game table."""
    return run_page_ingest(spark, tables_dir, out_dir).games()
