"""Runnable text jobs: each takes a SparkSession and a data folder and returns a DataFrame.

They read the Parquet datasets ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialcast.llm import (
    counts,
    fingerprints,
    leaks,
    licenses,
    mixing,
    passages,
    quality,
    repeated_lines,
    rules,
    similar,
    tokens,
)
from serialcast.session import configure, scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """A fixed fifth of all documents, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a line model fitted on the labelled ones.

    ``held_out`` marks documents whose labels the fit never sees, to measure it by.
    """
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_line_model(documents, _table(spark, data_dir, "labels"), ~is_held_out())
    scored = quality.score_documents(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted rules and the share of content lines decide for every document whether it stays."""
    documents = _table(spark, data_dir, "documents")
    return rules.judge_documents(documents, quality.fit_line_model(documents, _table(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and its source's target."""
    documents = _table(spark, data_dir, "documents")
    sizes = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.words_taken(*mixing.mix_sources(sizes))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def default_tokenizer() -> str:
    """The tokenizer file ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def stored_tokens(documents: DataFrame) -> DataFrame:
    """Write ``documents`` as a new token dataset, read it back, and tell where each document lies in it."""
    spark = documents.sparkSession
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(documents, path, default_tokenizer())
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place, size and checksum of every document in a token dataset of all of them."""
    return stored_tokens(_table(spark, data_dir, "documents"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds, as a digest."""
    cut = passages.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words and word pieces every document has, by the ranks of ``byte_bpe_50k.tiktoken``."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text(encoding="ascii")
    return counts.count_tokens(_table(spark, data_dir, "documents"), ranks)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the licence it names."""
    documents = _table(spark, data_dir, "documents")
    return licenses.find_licenses(documents, licenses.fit_license_model(documents))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, up to one word."""
    return repeated_lines.repeated_lines(_table(spark, data_dir, "documents"))


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of documents with nearly the same one."""
    return fingerprints.fingerprint_groups(_table(spark, data_dir, "documents"))
