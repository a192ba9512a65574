"""Corpus jobs over the ``documents`` table, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.llm.exact_dedup import copy_groups
from reliefgap.llm.language_id import fit, identify
from reliefgap.llm.lm_scores import score_texts
from reliefgap.llm.mixing import mix_sources
from reliefgap.llm.packing import pack_documents
from reliefgap.llm.passages import remove_repeats
from reliefgap.llm.personal_data import personal_data_by_document
from reliefgap.llm.phrases import mine_phrases
from reliefgap.llm.quality import judge
from reliefgap.llm.secret_scan import secrets_by_document
from reliefgap.llm.simhash_dedup import near_groups


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The copy that stays for every document, dropped ones too."""
    return copy_groups(_documents(spark, tables))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 ids, with a checksum."""
    return pack_documents(_documents(spark, tables)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words the mixture takes from every document."""
    return mix_sources(_documents(spark, tables)).select("doc_id", "size", "source_size", "target", "taken", "uses")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(_documents(spark, tables))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents,
    chosen by a checksum of the id, is held out of the fitting."""
    docs = _documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_by_document(_documents(spark, tables))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets_by_document(_documents(spark, tables))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality figures and the verdict on every document."""
    return judge(_documents(spark, tables))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return remove_repeats(_documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated_words")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of every text; a seventh of the documents, chosen by
    a checksum of the id, is held out of the training."""
    docs = _documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language that hold together most strongly."""
    return mine_phrases(_documents(spark, tables))
