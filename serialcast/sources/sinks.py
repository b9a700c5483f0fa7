"""Stores for raw rows: a run-partitioned sink and a schema-guarded append.

* ``write_run_slices`` stores rows partitioned by ``cohort`` and ``run_id``;
  writing a slice again replaces exactly that slice (dynamic partition
  overwrite), leaving every other slice as it was.
* ``guarded_append`` appends a batch only when its column names *and order*
  match what is stored. A mismatch raises and writes nothing; an empty batch
  writes nothing and creates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class SchemaMismatchError(ValueError):
    """Raised when a batch's columns differ from the stored table's."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_run_slices(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write (or replace) the (cohort, run_id) slices present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cohort", "run_id")
        .format(fmt)
        .save(path)
    )


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of a stored append table in stored order, or None when it does not exist."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).columns


def guarded_append(batch: DataFrame, path: str) -> bool:
    """Append ``batch`` when its columns equal the stored ones in name and order.

    Returns False (and writes nothing) for an empty batch; raises
    :class:`SchemaMismatchError` for a mismatch. The first non-empty batch
    creates the table.
    """
    spark = batch.sparkSession
    if batch.isEmpty():
        return False
    stored = stored_columns(spark, path)
    if stored is not None and stored != batch.columns:
        missing = [c for c in stored if c not in batch.columns]
        extra = [c for c in batch.columns if c not in stored]
        raise SchemaMismatchError(
            f"columns differ from the stored table: missing {missing}, unexpected {extra}, "
            f"stored order {stored}, batch order {batch.columns}"
        )
    batch.write.mode("append").parquet(path)
    return True
