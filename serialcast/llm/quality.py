"""Score documents by the quality of their lines.

A linear-chain conditional random field labels every line good or bad from its
own features and those of its neighbours. The forward-backward marginals,
weighted by line length, add up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serialcast.llm import crf
from serialcast.llm.frames import free_name, map_texts
from serialcast.llm.lines import FEATURES, line_features, split_lines
from serialcast.llm.words import split_words

ACCEPT_FROM = 0.3
SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 64


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
) -> crf.LineModel:
    """Learn good and bad lines from documents labelled as a whole (``labels``: doc_id, quality 0 or 1).

    Every line of a labelled document carries the document's label. The fit uses
    at most ``sample_documents`` labelled documents, chosen by a hash of their id,
    and of each the first ``sample_lines`` lines; this bounds what reaches the
    Spark driver. ``usable`` is a condition on doc_id that labelled rows must meet.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = (
        known.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_documents)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in split_words(batch["text"]):
                lines = split_lines(words)
                values = line_features(words, lines)
                for a, b in zip(lines.bounds[:-1], lines.bounds[1:], strict=True):
                    found.append(values[a : min(b, a + sample_lines)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["quality"], pa.array(found, pa.binary())],
                ["doc_id", "quality", "lines"],
            )

    got = texts.mapInArrow(rows, "doc_id long, quality int, lines binary").collect()
    got.sort(key=lambda row: (row["doc_id"], row["quality"], bytes(row["lines"])))
    chains = [np.frombuffer(row["lines"], dtype=np.float32).reshape(-1, len(FEATURES)) for row in got]
    sizes = np.array([len(x) for x in chains], dtype=np.int64)
    features = np.concatenate(chains) if chains else np.zeros((0, len(FEATURES)), np.float32)
    targets = np.repeat(np.array([row["quality"] for row in got], dtype=np.int64), sizes)
    return crf.fit(features, np.concatenate([[0], np.cumsum(sizes)]), targets)


def document_scores(column: pa.Array, model: crf.LineModel) -> np.ndarray:
    """Length-weighted mean probability that a line is good; a text without words scores 0."""
    out = []
    for words in split_words(column):
        lines = split_lines(words)
        good = model.marginals(line_features(words, lines), lines.bounds)
        doc = np.repeat(np.arange(len(words.offsets) - 1), np.diff(lines.bounds))
        n = len(words.offsets) - 1
        weight = np.bincount(doc, lines.lengths, n)
        out.append(np.bincount(doc, good * lines.lengths, n) / np.maximum(weight, 1))
    return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def _scored(documents: DataFrame, model: crf.LineModel, name: str, keep: list[str]) -> DataFrame:
    return map_texts(
        documents,
        lambda texts: [pa.array(document_scores(texts, model), pa.float64())],
        StructType().add(name, "double"),
        keep,
    )


def score_documents(documents: DataFrame, model: crf.LineModel) -> DataFrame:
    """Each document's doc_id, its score from 0 to 1, and predicted: 1 from ``ACCEPT_FROM`` on, else 0.

    Scores come from whole texts and nothing else. Repeated rows each get a row;
    NULL, empty and blank texts score 0.
    """
    scored = _scored(documents, model, "score", ["doc_id"])
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def keep_good_documents(documents: DataFrame, model: crf.LineModel) -> DataFrame:
    """The rows of ``documents``, columns unchanged, whose text scores ``ACCEPT_FROM`` or more."""
    name = free_name(documents, "score")
    return _scored(documents, model, name, documents.columns).where(F.col(name) >= ACCEPT_FROM).drop(name)
