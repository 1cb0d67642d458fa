import glob
from threading import Barrier, Thread

import pyarrow.parquet as pq

from fieldhouse.operators.loading import export_csv, load_if_absent, read_csv_export
from fieldhouse.session import unique_name


def test_one_of_two_loads_at_once_creates_the_table(spark, tmp_path):
    for n in range(4):
        both, namespace, table, created = Barrier(2), unique_name("race"), f"t{n}", []

        def load(value):
            def rows():
                both.wait()  # neither has written anything before both have begun
                return spark.range(5).selectExpr("id", f"{value} AS writer")
            created.append((load_if_absent(spark, rows, namespace, table, str(tmp_path)), value))

        threads = [Thread(target=load, args=(value,)) for value in (1, 2)]
        for thread in threads:
            thread.start()
        for thread in threads:
            thread.join()
        assert sorted(c for c, _ in created) == [False, True]
        winner = next(value for c, value in created if c)
        assert {tuple(r) for r in spark.table(f"{namespace}.{table}").collect()} == {(i, winner) for i in range(5)}


def test_files_hold_ranges_of_the_order_columns(spark, tmp_path):
    rows = spark.range(20000).selectExpr("id % 50 AS season", "uuid() AS text")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        load_if_absent(spark, rows, unique_name("ordered"), "t", str(tmp_path), ["season", "missing", "text"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    files = [pq.read_table(path)["season"].to_pylist() for path in glob.glob(f"{tmp_path}/t/run-*/*.parquet")]
    assert len(files) >= 4 and all(season == sorted(season) for season in files)
    assert sum(7 in season for season in files) <= 2 and sum(map(len, files)) == 20000


def test_exports_of_the_same_rows_are_equal_file_by_file(spark, tmp_path):
    rows = spark.range(100).selectExpr("id % 7 AS week", "CAST(id % 10 AS STRING) AS `a.b`", "IF(id % 3 = 0, NULL, 2000 + id % 4) AS year")
    rows = rows.unionByName(rows.where("week < 3"))  # repeated rows
    for partitions in (1, 5, 3):
        export_csv(rows.repartition(partitions), str(tmp_path / "out"), ["year", "missing", "week"], rows_per_file=40)
    exports = [[p.read_bytes() for p in sorted(run.glob("part-*.csv"))] for run in sorted((tmp_path / "out").glob("run-*"))]
    assert len(exports) == 3 and exports[0] == exports[1] == exports[2]
    sizes = [f.count(b"\n") - 1 for f in exports[0]]
    total = rows.count()
    assert sizes == [40] * (total // 40) + [total % 40]
    back = [tuple(r) for r in read_csv_export(spark, str(tmp_path / "out"), rows.schema).collect()]
    assert sorted(back, key=str) == sorted((tuple(r) for r in rows.collect()), key=str)
