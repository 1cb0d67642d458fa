"""Predicting betting outcomes from lines, weather and venue with Spark MLlib.

Two binary targets over completed distinct games: whether the favourite covers the spread (covers
against misses; pushes and games without a resolved favourite are left out) and whether the total
goes over the line (overs against unders). Features: the size of the spread, whether the favourite
plays at home, the total line, temperature, wind and humidity (0 where missing, with missing-value flags),
neutral site, playoff game, season and venue type. The latest seasons are held out for testing, so
the reported accuracy is measured on games the model never saw, next to the majority-class rate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.functions.numbers import decimal_or_null
from fieldhouse.operators.dedup import distinct_rows
from fieldhouse.plans.betting import with_favorite_side
from fieldhouse.session import fresh_work_dir, materialize
from fieldhouse.sources.tables import read_table

HELD_OUT_SEASONS = 5
# Model inputs: measured values (0 where missing, with a flag saying so), indicators and the season.
MEASURED = ["spread_size", "total_line", "temperature", "wind", "humidity"]
INDICATORS = ["favorite_home", "neutral", "playoff", "season"]
METRICS_SCHEMA = ("target string, train_rows bigint, test_rows bigint, test_accuracy double, "
                  "majority_baseline double, test_auc double")


def _measured(value: F.Column, name: str) -> list[F.Column]:
    """The value (0 when missing) and a flag that is 1 when it is missing."""
    v = value.cast("double")
    return [F.coalesce(v, F.lit(0.0)).alias(name), F.when(v.isNull(), 1.0).otherwise(0.0).alias(f"{name}_missing")]


def feature_rows(games: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """Completed distinct games with model features and the two labels (null where unresolved)."""
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    sided = with_favorite_side(done, teams)
    # One venue type per name, so a name listed twice does not duplicate games.
    kinds = venues.where(F.col("stadium_name").isNotNull()).groupBy("stadium_name").agg(
        F.min("stadium_type").alias("venue_type"))
    joined = sided.join(kinds, sided["stadium"] == kinds["stadium_name"], "left")
    margin = F.col("score_home") - F.col("score_away")
    fav_margin = F.when(F.col("favorite_side") == "home", margin).when(F.col("favorite_side") == "away", -margin)
    spread_gap = fav_margin + F.col("spread_favorite")
    line = decimal_or_null(F.col("over_under_line"))
    total_gap = (F.col("score_home") + F.col("score_away")) - line
    return joined.select(
        F.col("schedule_season").alias("season_key"),
        *_measured(F.abs(F.col("spread_favorite")), "spread_size"),
        *_measured(line, "total_line"),
        *_measured(F.col("weather_temperature"), "temperature"),
        *_measured(F.col("weather_wind_mph"), "wind"),
        *_measured(F.col("weather_humidity"), "humidity"),
        F.when(F.col("favorite_side") == "home", 1.0).otherwise(0.0).alias("favorite_home"),
        F.when(F.col("stadium_neutral"), 1.0).otherwise(0.0).alias("neutral"),
        F.when(F.col("schedule_playoff"), 1.0).otherwise(0.0).alias("playoff"),
        F.col("schedule_season").cast("double").alias("season"),
        F.coalesce(F.col("venue_type"), F.lit("unknown")).alias("venue_type"),
        F.when(spread_gap > 0, 1.0).when(spread_gap < 0, 0.0).alias("covers"),
        F.when(total_gap > 0, 1.0).when(total_gap < 0, 0.0).alias("goes_over"),
    )


def _pipeline(label: str) -> Pipeline:
    inputs = [*MEASURED, *[f"{m}_missing" for m in MEASURED], *INDICATORS, "venue_vec"]
    return Pipeline(stages=[
        StringIndexer(inputCol="venue_type", outputCol="venue_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["venue_idx"], outputCols=["venue_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=50),
    ])


def _fitted(train: DataFrame, label: str) -> PipelineModel:
    """The model, saved and read again. A model fresh from training holds its session, which can't be sent to tasks
    once any DataFrame of that session was observed."""
    path = fresh_work_dir(train.sparkSession, "outcome-model")
    _pipeline(label).fit(train).save(path)
    return PipelineModel.load(path)


def evaluate_target(rows: DataFrame, label: str, test_from_season: int) -> tuple:
    data = rows.where(F.col(label).isNotNull())
    train = data.where(F.col("season_key") < test_from_season).persist()
    test = data.where(F.col("season_key") >= test_from_season)
    try:
        n_train, positives = train.agg(F.count(F.lit(1)), F.sum(label)).first()
        if not n_train:
            return label, 0, test.count(), None, None, None
        scored = _fitted(train, label).transform(test)
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col(label)).alias("hit"),
                           F.sum(label).alias("pos")).first()
        majority = 1.0 if positives * 2 >= n_train else 0.0
        if stats.n:
            accuracy = stats.hit / stats.n
            baseline = (stats.pos if majority == 1.0 else stats.n - stats.pos) / stats.n
            auc = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(scored) \
                if 0 < stats.pos < stats.n else None
        else:
            accuracy = baseline = auc = None
        return label, int(n_train), int(stats.n), accuracy, baseline, auc
    finally:
        train.unpersist()


def line_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and score both models; one metrics row per target on the held-out latest seasons."""
    rows = materialize(feature_rows(read_table(spark, tables_dir, "game_lines"), read_table(spark, tables_dir, "teams"),
                                    read_table(spark, tables_dir, "venues")), "model-rows")
    labelled = rows.where(F.col("covers").isNotNull() | F.col("goes_over").isNotNull())
    last = labelled.agg(F.max("season_key")).first()[0]
    test_from = (last or 0) - HELD_OUT_SEASONS + 1
    results = [evaluate_target(rows, label, test_from) for label in ("covers", "goes_over")]
    return spark.createDataFrame(results, METRICS_SCHEMA)
