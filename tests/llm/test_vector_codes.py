import hashlib

import numpy as np

from fieldhouse.llm.vector_codes import compress_vectors, embedding_codes


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks by measuring every distance in every round."""
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    first = [v for _, v in sorted(rows)][:entries]
    books = np.array(first).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((x[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)], 1)

    for _ in range(rounds):
        code = nearest()
        for p in range(parts):
            for e in range(len(first)):
                own = x[code[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    code = nearest()
    error = sum(((x[:, p] - books[p][code[:, p]]) ** 2).sum(axis=1) for p in range(parts))
    return {i: (c.tolist(), int(e)) for (i, _), c, e in zip(rows, code, error)}, books


def coded(spark, rows, *sizes):
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, v array<long>, code string").repartition(3)
    found, books = compress_vectors(df, *sizes)
    return {r["row"]["vec_id"]: (r["code"], r["error"]) for r in found.collect()}, books


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.integers(-900, 900, (30, 12))
    rows = [(i, (centres[draw.integers(30)] + draw.integers(-60, 60, 12)).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 2100)]  # many equal vectors
    for sizes in ((3, 16, 6), (4, 20, 9), (2, 3, 2)):
        want, want_books = brute_force(rows, *sizes)
        got, books = coded(spark, rows, *sizes)
        assert got == want and (books == want_books).all()


def test_ties_go_to_the_lower_entry(spark):
    rows = [(i, [i % 3, i % 2]) for i in range(40)]  # small whole numbers: most distances are tied
    want, _ = brute_force(rows, 2, 8, 4)
    assert coded(spark, rows, 2, 8, 4)[0] == want


def test_few_unusable_and_no_vectors(spark):
    rows = [(5, [1, 2]), (9, [7, 7]), (3, None), (4, [None, 1]), (None, [1, 1]), (11, [1, 2, 3])]
    got, books = coded(spark, rows, 2, 16, 6)
    assert got == {5: ([0, 0], 0), 9: ([1, 1], 0)} and books.shape == (2, 2, 1)
    got, books = coded(spark, rows[2:5], 2, 16, 6)
    assert got == {} and books.size == 0


def test_digests_of_embeddings(spark, tmp_path):
    rows = [(i, [i % 5 / 4096 + 0.00001 * (j % 2) for j in range(16)], [3, None][i % 2]) for i in range(9)]
    rows += [(90, None, 3), (91, [float("nan")] * 16, 3), (92, [float("-inf")] * 16, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    scaled = [(i, np.floor(np.array(v, np.float32).astype(float) * 4096).astype(int).tolist()) for i, v, _ in rows[:9]]
    want, books = brute_force(scaled, 8, 16, 6)
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == {i: (bytes(c).hex(), e) for i, (c, e) in want.items()}
    for label in (0, 1):
        assert {r["label_error"] for i, r in got.items() if i % 2 == label} == {sum(e for i, (_, e) in want.items() if i % 2 == label)}
    assert {r["codebooks_sha256"] for r in got.values()} == {
        hashlib.sha256(",".join(str(n) for n in books.ravel().tolist()).encode()).hexdigest()}
