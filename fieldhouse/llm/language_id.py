"""Language identification with string kernels.

Two texts are as alike as the share of letter n-grams (one to three letters) that both hold. A sample
of labelled texts trains one kernel ridge classifier per language in the space spanned by a few
landmark texts (the Nyström approximation). A kernel of presences is linear, so the landmarks and the
classifiers fold into one weight per n-gram and language, and texts are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldhouse.session import ship_package
from fieldhouse.sources.tables import read_table

FEATURES = 1 << 15
UNDETERMINED = "und"
#: Rows that training takes at most, over all languages in equal parts, and how many of them are landmarks.
TRAINING_ROWS = 1200
LANDMARKS = 240
RIDGE = 1e-3
BLOCK = 64


class LanguageModel(NamedTuple):
    """weights holds a column for each of the languages."""

    languages: list[str]
    weights: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def mark_ngrams(text: str, row: np.ndarray) -> bool:
    """Set the features of a text's n-grams in row; False if it has no letter. Other characters count as spaces."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _is_letter()[codes]
    if not letters.any():
        return False
    codes = np.where(letters, codes, 32).astype(np.uint32)
    grams = codes
    for size in range(3):
        if size:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[size:]
        mixed = (grams + np.uint32(size + 1)) * np.uint32(0x9E3779B1)
        row[(mixed ^ mixed >> np.uint32(15)) % np.uint32(FEATURES)] = 1
    return True


def fit_model(packed: list[bytes], labels: list[str]) -> LanguageModel:
    """Train on presence vectors packed to bits. Without any, the model knows no language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))

    def unit_rows(some: list[bytes]) -> np.ndarray:
        x = np.unpackbits(np.frombuffer(b"".join(some), np.uint8).reshape(len(some), -1), axis=1).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    landmarks = unit_rows(packed[:: max(1, -(-len(packed) // LANDMARKS))])
    kernel = np.vstack([unit_rows(packed[i:i + BLOCK]) @ landmarks.T for i in range(0, len(packed), BLOCK)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    to_space = vectors[:, usable] / np.sqrt(values[usable])
    x = kernel @ to_space
    y = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(x.T @ x + RIDGE * len(x) * np.eye(x.shape[1]), x.T @ y)
    return LanguageModel(languages, (landmarks.T @ (to_space @ solved)).astype(np.float32))


def train_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on a sample of at most `rows` documents with text and lang, as many of each language as there are.

    The sample depends on doc_id alone. Texts become bit vectors of fixed size before they leave their task.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "text", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("draw"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit_model([], [])
    each = max(1, rows // len(counts))
    limits = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, int(min(1, 2 * each / n + 20 / n) * (1 << 30)))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                row = np.zeros(FEATURES, np.uint8)
                out.append(np.packbits(row).tobytes() if mark_ngrams(text.as_py(), row) else None)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("draw"), pa.array(out, pa.binary())],
                                             names=["lang", "draw", "bits"])

    drawn = labelled.where(F.col("draw") < limits[F.col("lang")]).mapInArrow(pack, "lang string, draw long, bits binary")
    order = Window.partitionBy("lang").orderBy("draw", "bits")
    sample = (drawn.where("bits IS NOT NULL").withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= each).orderBy("nth", "lang").collect())
    return fit_model([bytes(r["bits"]) for r in sample], [r["lang"] for r in sample])


def predict(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """(language, score from 0 to 1) of each text; (UNDETERMINED, 0.0) for null and for texts without a letter."""
    out: list[tuple[str, float]] = []
    for i in range(0, len(texts), BLOCK):
        some = texts[i:i + BLOCK]
        x = np.zeros((len(some), FEATURES), np.float32)
        known = [t is not None and mark_ngrams(t, row) and bool(model.languages) for t, row in zip(some, x)]
        margins = x @ model.weights / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
        for ok, margin in zip(known, margins):
            best = int(margin.argmax()) if ok else 0
            out.append((model.languages[best], float(np.clip((margin[best] + 1) / 2, 0, 1))) if ok else (UNDETERMINED, 0.0))
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone; other columns are ignored."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text is in a language, which fills in `lang` where that is null; all else is as it was.

    Texts that are null or hold no letter go. If the model knows no language, all others stay without one.
    """
    ship_package(docs.sparkSession)
    at, lang_at = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch.column(at).to_pylist(), batch.columns
            if model.languages:
                found = [p for p, _ in predict(texts, model)]
                keep = [p != UNDETERMINED for p in found]
                columns[lang_at] = pc.coalesce(columns[lang_at], pa.array(found, columns[lang_at].type))
            else:
                keep = [t is not None and any(map(str.isalpha, t)) for t in texts]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


HELD_OUT = "pmod(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)), 4) = 2"


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them (held_out) is never trained on, to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(f"NOT ({HELD_OUT})"))
    return identify_languages(docs, model).selectExpr("doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score")
