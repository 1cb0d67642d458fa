import numpy as np

from fieldhouse.llm.vector_search import nearest_embeddings, top_products


def brute_force(rows, k):
    out = []
    for q, v in rows:
        if q % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_results_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.integers(-9, 9, 4).tolist()) for i in range(700)]
    rows += [(i, [3, 3, 3, 3]) for i in range(700, 1000)]  # a third of all vectors are equal
    rows += [(i, draw.integers(-90, 90, 4).tolist()) for i in range(1000, 1200)]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    for size in (5000, 300):
        got = top_products(df, "vec_id % 10 = 0", 5, size).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, 5)


def test_repeated_rows_count_once(spark):
    draw = np.random.default_rng(9)
    rows = [(i, draw.integers(-9, 9, 4).tolist()) for i in range(400)]
    df = spark.createDataFrame(rows + rows[:150] * 2, "vec_id long, v array<long>")
    for size in (5000, 100):
        got = top_products(df, "vec_id % 10 = 0", 5, size).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, 5)


def test_unusable_vectors_and_few_candidates(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [-0.0001, 1.0]), (100, [0.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, nearest_embeddings(spark, str(tmp_path)).collect())) == [
        (0, 1, 100, 512 * 2048), (0, 2, 5, -1024 + 512 * 1024), (100, 1, 5, 2048 * 1024), (100, 2, 0, 512 * 2048)]


def test_empty_table(spark):
    assert top_products(spark.createDataFrame([], "vec_id long, v array<long>"), "vec_id % 10 = 0").count() == 0
