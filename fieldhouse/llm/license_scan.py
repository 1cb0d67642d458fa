"""Find license notices in documents with MinHash bands and exact containment.

Texts are cut into overlapping windows a little longer than the notices. A notice and a window that share
enough five-word shingles have, for one of many hash functions at least, the same lowest shingle; each
function is a band, and equal bands bring a window and a notice together. The shingles of each such pair
are then compared exactly. Where several licenses match, the nearest one counts. Everything is a DataFrame operation.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm.license_notices import NOTICES, SPDX_TAG
from fieldhouse.session import materialize
from fieldhouse.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Bands of one row. A window that holds a notice shares at least a fifth of all shingles with it, so that it is
#: missed by all bands with a probability of 0.8 ** 48, or 1 in 45,000, at most.
BANDS = 48
#: Words of so many letters are taken to be rare.
RARE_LETTERS = 7
#: Shorter words that most texts hold.
COMMON_WORDS = {"a", "and", "as", "by", "for", "in", "is", "of", "or", "the", "this", "to", "under", "with"}
#: Notices of at most so many words are looked for in windows an eighth longer.
WINDOW_WORDS = (8, 16, 32, 64, 128, 256, 512)
#: Matches are compared with each other within stretches of so many words.
PLACE_WORDS = 1024


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; the start of an SPDX tag is read as SPDX_TAG."""
    return F.array_remove(F.split(F.lower(F.regexp_replace(text, "(?i)SPDX-License-Identifier:", SPDX_TAG)), r"[^\p{L}\p{N}]+"), "")


def telling_words(notices: list[tuple[str, str]]) -> list[str]:
    """Words of which every text that holds enough of any notice has at least one.

    They are chosen so that too many shingles of a notice hold one for a match to do without; long words
    come first, as few other texts hold them.
    """
    chosen: list[str] = []
    for _, text in notices:
        words = re.findall(r"[^\W_]+", text.lower())
        shingles = {tuple(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}
        spare = len(shingles) - MIN_CONTAINMENT * len(shingles)
        own: list[str] = []
        while sum(any(w in s for w in own + chosen) for s in shingles) <= spare:
            left = [s for s in shingles if not any(w in s for w in own + chosen)]
            own.append(max(sorted(Counter(w for s in left for w in set(s)).items()), key=lambda c: (len(c[0]) >= RARE_LETTERS, c[0] not in COMMON_WORDS and not c[0].isdigit(), c[1], len(c[0])))[0])
        chosen += own
    return chosen


def with_shingles(windows: DataFrame) -> DataFrame:
    """Adds `shingles`, the hashes of the distinct shingles of `words`."""
    shingles = F.expr(f"transform(sequence(1, size(words) - {SHINGLE_WORDS - 1}), i -> xxhash64(array_join(slice(words, i, {SHINGLE_WORDS}), ' ')))")
    return windows.where(F.size("words") >= SHINGLE_WORDS).withColumn("shingles", F.array_distinct(shingles))


def with_bands(windows: DataFrame) -> DataFrame:
    """A row for each band, with the lowest hash of the window's shingles under the band's function.

    The outer form of explode keeps Spark from testing the array for emptiness beforehand, which would compute it twice.
    """
    lowest = F.expr(f"transform(sequence(1, {BANDS}), b -> struct(b AS band, array_min(transform(shingles, s -> xxhash64(s, b))) AS lowest))")
    return windows.select("*", F.explode_outer(lowest).alias("b")).select("*", "b.band", "b.lowest").drop("b")


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """doc_id, license, containment and word (where the window starts) of the best match of each license in a document.

    Where several licenses match at one place, only the nearest is returned. A match is a window with at least
    MIN_CONTAINMENT of a notice's distinct shingles. notices: (license, wording); a wording that hasn't 5 to 512 words is refused.
    Null and short texts match nothing. Of an SPDX tag with several licenses the first is found. Repeated rows count once. Columns other than doc_id and text are ignored.
    """
    for license_name, wording in notices:
        if not SHINGLE_WORDS <= len(re.findall(r"[^\W_]+", wording)) <= max(WINDOW_WORDS):
            raise ValueError(f"a notice of {license_name} hasn't {SHINGLE_WORDS} to {max(WINDOW_WORDS)} words: {wording[:80]}")
    spark = docs.sparkSession
    templates = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    templates = with_shingles(templates.select("notice", "license", words_of(F.col("text")).alias("words")))
    sizes = F.array(*[F.lit(n) for n in WINDOW_WORDS])
    templates = materialize(with_bands(templates.select(
        "notice", "license", F.array_min(F.filter(sizes, lambda n: n >= F.size("words"))).alias("window"), F.col("shingles").alias("wanted"), "shingles")).drop("shingles"), "notices")
    used = [r["window"] for r in templates.select("window").distinct().orderBy("window").collect()]

    telling = telling_words(notices)
    texts = docs.select("doc_id", "text").where(F.col("text").rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(telling)})(?![\p{{L}}\p{{N}}])"))
    # written once, so that texts are cut into words once and not for each window
    words = materialize(texts.select("doc_id", words_of(F.col("text")).alias("all_words")), "notice-words")
    marks = F.array(*[F.lit(w) for w in telling])
    found = None
    for window in used:
        step = window // 8
        cut = F.filter(F.transform(F.sequence(F.lit(0), F.greatest(F.size("all_words") - window, F.lit(0)) + step - 1, F.lit(step)), lambda i: F.struct(
            i.alias("word"), F.slice("all_words", i + 1, window + step).alias("words"))), lambda w: F.arrays_overlap(w["words"], marks))
        windows = words.select("doc_id", F.explode_outer(cut).alias("w")).where("w IS NOT NULL").select("doc_id", F.lit(window).alias("window"), "w.word", "w.words")
        found = windows if found is None else found.unionByName(windows)
    banded = with_bands(with_shingles(found).drop("words"))
    met = banded.join(templates, ["window", "band", "lowest"]).select(
        "doc_id", "license", "word", "window", F.array_intersect("shingles", "wanted").alias("shared"), F.size("wanted").alias("size"))
    met = met.withColumn("containment", F.size("shared") / F.col("size")).where(F.col("containment") >= MIN_CONTAINMENT).drop("size").distinct()
    best = F.max(F.struct("containment", (-F.col("word")).alias("back"))).alias("best")
    return nearest_licenses(met).groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", "best.containment", (-F.col("best.back")).alias("word"))


def nearest_licenses(matches: DataFrame) -> DataFrame:
    """The matches (doc_id, license, containment, word) without those that another license explains better.

    Licenses borrow each other's wording. A match goes if all that it shares with the text is also shared by
    another license there, and that one shares more or, if not, has the higher containment. Matches are compared within
    stretches of PLACE_WORDS words, each with what reaches into its own, so that long texts full of notices are no burden.
    """
    reach = max(WINDOW_WORDS) * 9 // 8
    stretches = F.sequence(F.floor((F.greatest(F.col("word") - reach, F.lit(0))) / PLACE_WORDS), F.floor((F.col("word") + reach) / PLACE_WORDS))
    match = F.struct("license", "containment", "word", "window", "shared")
    near = matches.select("doc_id", F.explode(stretches).alias("stretch"), match.alias("m")).groupBy("doc_id", "stretch").agg(F.collect_list("m").alias("all"))
    left = F.expr(f"""filter(all, a -> floor(a.word / {PLACE_WORDS}) = stretch AND NOT exists(all, b ->
        b.license != a.license AND b.word < a.word + a.window * 9 / 8 AND a.word < b.word + b.window * 9 / 8
        AND (size(b.shared), b.containment, b.license) > (size(a.shared), a.containment, a.license)
        AND size(array_except(a.shared, b.shared)) = 0))""")
    return near.select("doc_id", F.explode(left).alias("m")).select("doc_id", "m.license", "m.containment", "m.word")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices that documents hold, so that their terms can be kept."""
    return find_notices(read_table(spark, tables_dir, "documents"))
