"""Game-line CSV landings merged into the game store as they land.

Each micro-batch adds the text records of its own landings to a store as one version, so its cost does
not grow with the store, and a batch replayed after a restart finds its version there. The current games
are read from the stored records with the same code as the batch job: typed by all values, and the
latest record of each game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.functions.names import PROVENANCE
from fieldhouse.operators.snapshots import SnapshotTable
from fieldhouse.plans.line_files import LINES_FILE_PATTERN, current_games
from fieldhouse.plans.models import GAME_COLUMNS
from fieldhouse.session import materialize
from fieldhouse.sources.csv_documents import read_csv_documents
from fieldhouse.sources.tables import GAME_LINES_DDL
from fieldhouse.streaming.common import file_stream, run_folders


def run_line_drops(spark: SparkSession, drops_dir: str, out_dir: str | None, max_files_per_trigger: int | None = None) -> SnapshotTable:
    """Process every landing that has arrived in drops_dir, resuming from earlier progress."""
    output, progress = run_folders(spark, "line-drops", out_dir)
    store = SnapshotTable(spark, output, PROVENANCE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in store.versions():
            landings = materialize(batch.where(F.col("file_name").rlike(LINES_FILE_PATTERN)), "line-landings")
            store.append(read_csv_documents(landings)[0], batch_id)

    stream = file_stream(spark, drops_dir, "csv_drops", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def stored_games(store: SnapshotTable) -> DataFrame:
    """The current games of a store; game columns first, in their usual order, then others the files carried."""
    if store.read_all() is None:
        return store.spark.createDataFrame([], GAME_LINES_DDL)
    games = current_games(store)
    return games.select(*[c for c in GAME_COLUMNS if c in games.columns], *[c for c in games.columns if c not in GAME_COLUMNS])


def stream_line_drops(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the landing table's files and return the typed game store."""
    return stored_games(run_line_drops(spark, tables_dir, out_dir))
