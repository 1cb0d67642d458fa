import random

from corpus_pipeline import STAGES, run
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def through(spark, docs, folder):
    """The documents that are packed, by doc_id."""
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_every_passage_of_near_copies_survives_once(spark, tmp_path):
    draw, texts = random.Random(6), []
    for text in random_texts(6, 61, words=20000, most=500):
        words = text.replace("\n", " ").split()
        edited = [w if draw.random() > 1 / 60 else f"new{n}" for n, w in enumerate(words)]
        texts += [" ".join(words), " ".join(edited)]
    whole = through(spark, documents(spark, texts), str(tmp_path))
    for one in range(0, len(texts), 2):
        assert whole[one] == texts[one]
        assert len(whole.get(one + 1, "")) < len(texts[one + 1]) / 2


def test_documents_delivered_twice_survive_once(spark, tmp_path):
    texts = [t for t in random_texts(14, 71, words=20000, most=200) if len(t) > 250]
    docs = documents(spark, texts)
    longer = docs.where("doc_id = 3").selectExpr("doc_id", "concat(text, ' and more') AS text", *docs.columns[2:])
    assert through(spark, docs.union(docs.where("doc_id < 4")).union(longer), str(tmp_path)) == {
        **dict(enumerate(texts)), 3: texts[3] + " and more"}


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    clean = random_texts(40, 31, words=20000, most=150)
    texts = [*ODD_TEXTS, *clean, *clean[:5]]
    docs = documents(spark, texts, sources=("a", "b", None))
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents(spark, []).columns
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    first = len(ODD_TEXTS)
    whole = [i for i, text in enumerate(clean) if kept.get(first + i) == text]
    assert len(whole) >= 38  # very short random texts can fall together
    assert not any(kept.get(first + len(clean) + i) for i in range(5))
    pieces = run(spark, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(kept)


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
