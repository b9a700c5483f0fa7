"""Turn raw documents into a token dataset for training, stage by stage.

Each stage takes the rows its predecessor kept and returns rows with the columns
of ``documents``; the last one returns where each document lies in the token
dataset. Between stages the rows are written as Parquet and read again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serialcast.llm import jobs, leaks, mixing, quality, similar
from serialcast.session import configure, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model scores as bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good_documents(docs, quality.fit_line_model(docs, labels))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: 80 % of their runs of five words are the same."""
    return similar.keep_first_of_similar(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks for."""
    return mixing.repeat_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token dataset and return where each document lies in it."""
    return jobs.stored_tokens(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    configure(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
