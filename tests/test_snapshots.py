from pathlib import Path

from fieldhouse.operators.snapshots import SnapshotTable


def batch(spark, n):
    """A batch of two rows; every fifth one brings a column of its own."""
    return spark.range(2).selectExpr(f"{n} AS batch", "id", *(["'x' AS extra"] if n % 5 == 0 else []))


def test_batches_are_merged_into_a_few_sorted_runs(spark, tmp_path):
    store = SnapshotTable(spark, str(tmp_path), ["id"], merged=3)
    for n in range(29):
        assert store.append(batch(spark, n), n)
    assert [(first, count) for first, count, _ in store.pieces()] == [(0, 27), (27, 1), (28, 1)]
    assert store.versions() == list(range(29))
    got = {tuple(r) for r in store.read_all().select("batch", "id", "extra").collect()}
    assert got == {(n, i, "x" if n % 5 == 0 else None) for n in range(29) for i in range(2)}
    assert store.read_all().count() == 58
    assert len(list(tmp_path.glob("v=*/_SUCCESS"))) == 29  # nothing is deleted
    assert not store.append(batch(spark, 4), 4)  # a replayed batch is known although it was merged
    assert store.read_all().count() == 58 and store.latest()[0] == 28 and store.read(before=8).first()["batch"] == 7


def test_stopped_merges_and_missing_versions_change_nothing(spark, tmp_path):
    store = SnapshotTable(spark, str(tmp_path), merged=3)
    for n in (0, 1, 3, 4, 5):
        store.write(batch(spark, n), n)
    (tmp_path / "merged" / "from=000000000003-count=3-0a").mkdir(parents=True)  # has no marker: its writer was stopped
    Path(tmp_path / "v=000000000002").mkdir()
    assert store.versions() == [0, 1, 3, 4, 5] and len(store.pieces()) == 5
    store.merge()
    assert [(first, count) for first, count, _ in store.pieces()] == [(0, 1), (1, 1), (3, 3)]
    assert store.append(batch(spark, 2), 2)  # arrives late, beside the folder of the stopped writer
    assert [(first, count) for first, count, _ in store.pieces()] == [(0, 3), (3, 3)]
    assert store.read_all().count() == 12


def test_empty_store(spark, tmp_path):
    store = SnapshotTable(spark, str(tmp_path / "none"))
    store.merge()
    assert store.versions() == [] and store.read_all() is None and store.latest() is None
