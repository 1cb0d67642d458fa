"""Turn raw documents into packed training sequences, one stage after another.

Each stage is a function of (spark, docs, tables_dir) and works on all that the stage before it kept. All
but the last return documents with the columns they got. `run` writes every stage's result as parquet
under the session's checkpoint folder and reads it again, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.llm.common import one_row_per_id
from fieldhouse.llm.language_id import keep_identified, train_language_model
from fieldhouse.llm.line_runs import delete_copied_lines
from fieldhouse.llm.packing import pack_documents, with_checksums
from fieldhouse.llm.repeated_bytes import cut_repeats
from fieldhouse.llm.simhash import first_of_each
from fieldhouse.session import materialize
from fieldhouse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a language, named where it was missing; texts that are null or hold no letter go.

    Documents that were delivered twice are reduced to one row here, as the later stages cut what recurs.
    """
    docs = one_row_per_id(docs)
    return keep_identified(docs, train_language_model(docs))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines copied from earlier ones."""
    return delete_copied_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand in earlier documents, or earlier in the same text."""
    return cut_repeats(docs, keep_first=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_copied_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
