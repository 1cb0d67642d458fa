import tempfile

from pyspark.sql import functions as F

from fieldhouse.plans import  pages
from fieldhouse.streaming import page_ingest
from tests.conftest import canon


def rows(df):
    return canon([tuple(r) for r in df.collect()])


def land(df, folder, name):
    df.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_page_ingest_handles_late_and_newer_fetches(spark, odd):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    fetches = spark.read.parquet(f"{odd}/season_pages.parquet")
    cut = fetches.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    newer = fetches.where(F.col("fetched_at") >= F.lit(cut))
    older = fetches.where(F.col("fetched_at") < F.lit(cut))
    # Newer fetches land first, older ones late: the late ones must not win.
    for part in [newer, older]:
        land(part.repartition(3), landing, "season_pages")
        page_ingest.run_page_ingest(spark, landing, out, max_files_per_trigger=2)
    got = page_ingest.run_page_ingest(spark, landing, out).games()
    want, _ = pages.season_games_frame(spark, odd)
    assert got.columns == want.columns
    assert [f.dataType for f in got.schema] == [f.dataType for f in want.schema]
    assert rows(got) == rows(want)


def test_replayed_batch_changes_nothing(spark, odd):
    out = tempfile.mkdtemp()
    stores = page_ingest.PageStores(spark, out)
    fetches = spark.read.parquet(f"{odd}/season_pages.parquet")
    first, second = fetches.randomSplit([1.0, 1.0], seed=2)
    stores.apply(first, 0)
    stores.apply(second, 1)
    before = rows(stores.games())
    # A restart replays batch 1: the stores already hold version 1, so nothing is rewritten.
    stores.apply(second, 1)
    assert rows(stores.games()) == before
    assert sorted(stores.rows.versions()) == [0, 1]
