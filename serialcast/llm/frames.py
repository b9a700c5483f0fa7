"""Helpers for DataFrames whose ``text`` column is handled in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from serialcast.session import scratch_path


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written to the shared scratch folder and read from there."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame, work: Callable[[pa.Array], Sequence[pa.Array]], added: StructType, keep: Sequence[str]
) -> DataFrame:
    """The columns ``keep`` of ``df`` and those that ``work`` makes of a batch of texts.

    ``added`` has the new columns, in the order in which ``work`` returns them.
    """
    schema = StructType([df.schema[k] for k in keep] + added.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[1:], *work(batch.column(0))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return df.select(df["text"].alias(free_name(df, "_text")), *keep).mapInArrow(run, schema)
