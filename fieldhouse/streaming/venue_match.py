"""Per-season venue match counts kept current while game rows keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators.snapshots import SnapshotTable
from fieldhouse.streaming.common import file_stream, run_folders, static_table


def match_count_stream(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Streaming per-season (games, matched, unmatched) from a game-row stream and a fixed venue table.

    The venue side is reduced to distinct names and joined to the stream as a static table; the
    per-season counts are the only streaming state.
    """
    names = venues.where(F.col("stadium_name").isNotNull()).select("stadium_name").distinct() \
        .withColumn("__hit", F.lit(True))
    flagged = games.select("schedule_season", "stadium").join(
        names, F.col("stadium") == F.col("stadium_name"), "left")
    counts = flagged.groupBy("schedule_season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("__hit").isNotNull()).alias("matched"))
    return counts.select("schedule_season", "games", "matched", (F.col("games") - F.col("matched")).alias("unmatched"))


def run_venue_match_counts(spark: SparkSession, games_dir: str, tables_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None):
    """Process every game file that has arrived in games_dir, resuming from earlier progress."""
    output, progress = run_folders(spark, "venue-match", out_dir)
    store = SnapshotTable(spark, output)
    stream = match_count_stream(file_stream(spark, games_dir, "game_lines", max_files_per_trigger),
                                static_table(spark, tables_dir, "venues"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id)

    query = (stream.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", progress).trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def stream_venue_match_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the game table's files and return the current per-season counts."""
    store = run_venue_match_counts(spark, tables_dir, tables_dir, out_dir)
    counts = store.read()
    if counts is None:
        counts = spark.createDataFrame([], "schedule_season bigint, games bigint, matched bigint, unmatched bigint")
    return counts
