from pyspark.sql import functions as F

from fieldhouse.llm.language_id import UNDETERMINED, document_languages, identify_languages, keep_identified, train_language_model
from fieldhouse.sources.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents


def test_held_out_accuracy(spark, sf01):
    found = document_languages(spark, sf01).join(read_table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(spark, sf001):
    model = train_language_model(read_table(spark, sf001, "documents"))
    docs = documents(spark, ODD_TEXTS)
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    nothing = {i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in found.items() if r["lang_pred"] == UNDETERMINED} == nothing
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(ODD_TEXTS))) - nothing


def test_missing_languages_are_filled_in(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("length(text) > 100")
    kept = keep_identified(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))), train_language_model(docs))
    known = docs.select("doc_id", F.col("lang").alias("true_lang")).where("true_lang IS NOT NULL")
    pairs = kept.join(known, "doc_id").select("doc_id", "lang", "true_lang").collect()
    assert len(pairs) > 100 and all(r["lang"] == r["true_lang"] for r in pairs if r["doc_id"] % 2 == 0)
    assert sum(r["lang"] == r["true_lang"] for r in pairs) >= 0.98 * len(pairs)


def test_without_labels_everything_is_undetermined(spark):
    docs = documents(spark, ["some text", None], langs=(None,))
    found = identify_languages(docs, train_language_model(docs)).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [(UNDETERMINED, 0.0)] * 2


def test_without_labels_only_texts_without_letters_go(spark):
    docs = documents(spark, ["some text", None, "", "12 ...", "é"], langs=(None,))
    kept = keep_identified(docs, train_language_model(docs)).collect()
    assert {r["doc_id"] for r in kept} == {0, 4}
