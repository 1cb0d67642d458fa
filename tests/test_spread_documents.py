from pyspark.sql import functions as F

from fieldhouse.sources import spread_documents


def test_one_row_group_is_parsed_by_all_cores(spark, tmp_path):
    path = str(tmp_path / "docs.parquet")
    spark.range(80).select("id", F.sha2(F.col("id").cast("string"), 512).alias("content")).coalesce(1).write.parquet(path)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        docs = spark.read.parquet(path)
        assert docs.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism  # of which one holds all rows
        tasks = [r["count"] for r in spread_documents(docs).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(tasks) == 80 and max(tasks) <= 80 / spark.sparkContext.defaultParallelism
