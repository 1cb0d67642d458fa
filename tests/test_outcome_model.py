from pyspark.sql import Observation
from pyspark.sql import functions as F

from fieldhouse.plans.outcome_model import HELD_OUT_SEASONS, INDICATORS, MEASURED, evaluate_target, feature_rows, line_outcome_model


def test_held_out_accuracy(spark, odd):
    metrics = {r.target: r for r in line_outcome_model(spark, odd).collect()}
    assert set(metrics) == {"covers", "goes_over"}
    rows = feature_rows(spark.read.parquet(f"{odd}/game_lines.parquet"), spark.read.parquet(f"{odd}/teams.parquet"),
                        spark.read.parquet(f"{odd}/venues.parquet"))
    for label, m in metrics.items():
        labelled = rows.where(F.col(label).isNotNull())
        last = rows.where(F.col("covers").isNotNull() | F.col("goes_over").isNotNull()).agg(
            F.max("season_key")).first()[0]
        held_out = labelled.where(F.col("season_key") > last - HELD_OUT_SEASONS).count()
        assert m.test_rows == held_out and m.train_rows + m.test_rows == labelled.count()
        assert 0.0 <= m.test_accuracy <= 1.0 and 0.0 <= m.majority_baseline <= 1.0
    # Totals depend on weather and the line, so the over/under model beats always guessing the
    # more common outcome on seasons it never saw.
    assert metrics["goes_over"].test_accuracy > metrics["goes_over"].majority_baseline
    assert metrics["goes_over"].test_auc > 0.55


def test_scores_in_a_session_with_observed_frames(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    numbers = [F.lit(0.0).alias(c) for c in [*MEASURED[1:], *[f"{m}_missing" for m in MEASURED], *INDICATORS]]
    rows = spark.range(80).select((F.col("id") % 8).alias("season_key"), (F.col("id") % 5).cast("double").alias("spread_size"), *numbers,
                                  F.lit("outdoor").alias("venue_type"), (F.col("id") % 5 > 2).cast("double").alias("covers"))
    label, n_train, n_test, accuracy, baseline, _ = evaluate_target(rows, "covers", 6)
    assert (label, n_train, n_test, accuracy, baseline) == ("covers", 60, 20, 1.0, 0.6)
