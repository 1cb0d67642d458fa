"""Delete later copies of runs of lines, found by sorting the suffixes of all texts by prefix doubling.

A suffix is a text from one of its lines on. Every line that isn't blank has a rank. Suffixes of equal rank share
their first line and are an interval of the suffix array. The ranks of two neighbouring runs of n lines, sorted as pairs,
rank the runs of 2n lines, and two overlapping ones rank those of any number in between. Only suffixes that share
their first n lines with another one are carried on, until none are left, so each step handles less than the one
before. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldhouse.session import materialize
from fieldhouse.sources.tables import read_table

#: A run of lines counts as copied text only if it has so many characters in all. With 1, every line that recurs counts.
MIN_CHARS = 1


def name_of(*parts: Column | str) -> Column:
    """128 bits that stand for the parts. With 64, different lines of a very large corpus would share a name."""
    return F.struct(F.xxhash64(*parts).alias("one"), F.xxhash64(F.lit(1), *parts).alias("other"))


#: What tells texts apart, as different ones may come under one doc_id. Equal rows are one text.
TEXT = ["doc_id", "text_id"]


def ranked(runs: DataFrame) -> DataFrame:
    """The runs that occur more than once, with `rank`, which sorts like `run`, and `later`: the same run stands earlier, by doc_id and line.

    Ranks are written before rows meet them, so that Spark can split the join at a frequent line.
    """
    groups = runs.groupBy("run").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "nth")).alias("first")).where("copies > 1")
    groups = materialize(groups.orderBy("run").select("run", "first", F.monotonically_increasing_id().alias("rank")), "run-ranks")
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("nth") > F.col("first.nth"))
    return runs.join(groups, "run").withColumn("later", later).drop("run", "first")


def shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """For each line, the shortest runs with min_chars characters that start and that end with it: text, nth and size in lines.

    Every run with so many characters is made of such runs, and copies of it are made of the same ones.
    """
    stretch = Window.partitionBy(*TEXT, "stretch")
    found = [lines.select(*TEXT, F.min("nth").over(w).alias("nth"), F.count("*").over(w).alias("size"), F.sum(F.col("end") - F.col("start")).over(w).alias("chars"))
             for w in (stretch.orderBy("start").rangeBetween(0, min_chars - 1), stretch.orderBy("end").rangeBetween(1 - min_chars, 0))]
    return found[0].unionByName(found[1]).where(F.col("chars") >= min_chars).drop("chars").distinct()


def later_copies(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id and line (its number in the text, from 0) of every line in a later copy of a run of lines.

    Runs of any number of lines count if they have min_chars characters in all.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.expr(
        "filter(transform(split(text, '\\n', -1), (l, i) -> struct(i AS line, l AS content)), x -> x.content RLIKE '[^\\\\x09-\\\\x0D ]')")).alias("nth", "l"))
    lines = ranked(lines.select(*TEXT, "nth", "l.line", name_of("l.content").alias("run"), F.length("l.content").cast("long").alias("chars"))).distinct()
    in_text = Window.partitionBy(*TEXT).orderBy("nth")
    # start and end count the characters of recurring lines; a stretch is a row of such lines without a gap
    lines = materialize(lines.withColumns({"end": F.sum("chars").over(in_text), "stretch": F.col("nth") - F.row_number().over(in_text)}).withColumn(
        "start", F.col("end") - F.col("chars")), "recurring-lines")
    wanted = materialize(shortest_runs(lines, min_chars), "long-runs")
    runs, size = lines.select(*TEXT, "nth", F.lit(1).cast("long").alias("size"), "start", "end", "rank", "later"), 1
    reached = lines.select(*TEXT, "nth", "line", F.col("nth").cast("long").alias("until"))
    while not runs.isEmpty():
        copies = runs.where(F.col("later") & (F.col("end") - F.col("start") >= min_chars))
        reached = reached.unionByName(copies.select(*TEXT, "nth", F.lit(None).cast("int").alias("line"), (F.col("nth") + F.col("size")).alias("until")))
        # a run of size + 1 to 2 * size lines is ranked by the runs of size lines that it starts and ends with
        whole = runs.where(F.col("size") == size)
        longer = whole.select(*TEXT, "nth", F.lit(2 * size).cast("long").alias("size")).unionByName(
            wanted.where(F.col("size").between(size + 1, 2 * size - 1)))
        first = whole.select(*TEXT, "nth", "start", F.col("rank").alias("first_rank"))
        last = whole.select(*TEXT, F.col("nth").cast("long").alias("last"), "end", F.col("rank").alias("last_rank"))
        found = longer.join(first, [*TEXT, "nth"]).withColumn("last", F.col("nth") + F.col("size") - size).join(last, [*TEXT, "last"])
        runs = materialize(ranked(found.select(*TEXT, "nth", "size", "start", "end", F.struct("first_rank", "last_rank", "size").alias("run"))), "line-runs")
        size *= 2
    return reached.withColumn("reach", F.max("until").over(in_text)).where("line IS NOT NULL AND reach > nth").select("doc_id", "line").distinct()


def delete_copied_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents, all columns as they are, without the lines of later copies in text.

    The first copy, by doc_id and place in the text, stays. Blank lines stay. A text of
    which every line is copied becomes empty or blank; null stays null. Lines are what line breaks (\\n) separate.
    """
    gone = materialize(later_copies(docs, min_chars), "copied-lines")
    # What is deleted grows with the texts, so they are merged at every size.
    # A flag for each line up to the last one deleted, so that a line's flag is found by its number
    every = gone.groupBy("doc_id").agg(F.max("line").alias("last")).select("doc_id", F.explode(F.sequence(F.lit(0), "last")).alias("line"), F.lit(False).alias("gone"))
    flags = every.unionByName(gone.withColumn("gone", F.lit(True))).groupBy("doc_id", "line").agg(F.max("gone").alias("gone"))
    by_doc = flags.groupBy(F.col("doc_id").alias("gone_doc")).agg(F.sort_array(F.collect_list(F.struct("line", "gone"))).alias("gone_lines"))
    by_doc = materialize(by_doc.select("gone_doc", "gone_lines.gone"), "line-flags").select("gone_doc", F.col("gone").alias("gone_lines"))
    joined = docs.join(by_doc.hint("merge"), docs["doc_id"] == by_doc["gone_doc"], "left")
    kept = F.array_join(F.filter(F.split(docs["text"], "\n", -1), lambda line, i: ~F.coalesce(F.get(by_doc["gone_lines"], i), F.lit(False))), "\n")
    text = F.when(by_doc["gone_lines"].isNull(), docs["text"]).otherwise(kept).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def documents_without_copied_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines copied from earlier documents or from earlier in the text."""
    return delete_copied_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
