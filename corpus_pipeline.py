"""Turns the raw ``documents`` table into packed training sequences.

Each stage takes the session, the documents that the stage before kept and
the folder of the tables, and returns a DataFrame.  ``run`` writes every
stage's result as Parquet under the session's shared checkpoint folder and
reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefgap.llm.exact_dedup import drop_copies
from reliefgap.llm.language_id import fit, keep_identified
from reliefgap.llm.mixing import mixed_documents
from reliefgap.llm.packing import pack_documents
from reliefgap.llm.simhash_dedup import drop_near_copies
from reliefgap.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without a recognisable language."""
    return keep_identified(docs, fit(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one of every group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one of every group of near copies."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes documents, some repeatedly, so that sources meet their weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts the tokenized documents into sequences of 1024 ids."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
