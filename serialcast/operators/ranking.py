"""Ranks over a whole table without a single-partition window.

A window with no partition key sorts the whole table in one task. Instead the
table is range-partitioned on the ordering (sampling balances the ranges, and a
unique tie-break lets equal values split), numbered inside each range, and
shifted by the row count of all earlier ranges. The range assignment is
stored once so that the numbering and the offsets see the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialcast.session import materialize


def _as_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_running_sum(
    df: DataFrame,
    order: list[Column | str],
    weight: Column | str,
    out_col: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out_col`` = sum of ``weight`` over all rows up to and including this one.

    ``order`` must be a total order (end it with a unique column).
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = _as_cols(order)
    w = F.col(weight) if isinstance(weight, str) else weight
    ranged = materialize(
        df.withColumn("_w", w.cast("long"))
        .repartitionByRange(n_parts, *cols)
        .withColumn("_range", F.spark_partition_id())
    )
    in_range = Window.partitionBy("_range").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy("_range").agg(F.sum("_w").alias("_t"))
    # One row per range: a bounded table, safe to order in one task and broadcast.
    offsets = totals.select(
        "_range",
        (F.sum("_t").over(Window.orderBy("_range")) - F.col("_t")).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, F.col("_offset") + F.sum("_w").over(in_range))
        .drop("_w", "_range", "_offset")
    )


def global_row_number(
    df: DataFrame, order: list[Column | str], out_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Adds ``out_col``, 1-based position in ``order`` (a total order) over the whole table."""
    return global_running_sum(df, order, F.lit(1), out_col, partitions).withColumn(
        out_col, F.col(out_col).cast("long")
    )


def running_counts(df: DataFrame, value: str, group: list[str]) -> DataFrame:
    """Per group and different ``value``: its rows ``_c``, those up to it ``_cum`` and all of the group ``_n``.

    A value repeated in a third of all rows is a single row here, and one group may hold
    all rows: groups lie one after another in the same running count. NULL values do not count.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_c"))
    cum = global_running_sum(counts, [*group, value], "_c", "_cum")
    if not group:
        total = counts.agg(F.sum("_c").alias("_n"))
        return cum.crossJoin(F.broadcast(total))
    # One row per group; Spark decides how to join it.
    spans = cum.groupBy(*group).agg(F.min(F.col("_cum") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
    return cum.join(spans, group).withColumn("_cum", F.col("_cum") - F.col("_start")).drop("_start")


def exact_quantiles(df: DataFrame, value: str, probabilities: list[float], group: list[str] | None = None) -> DataFrame:
    """``quantiles`` (array of double) of ``value`` per group, exact and linearly interpolated.

    The two neighbouring order statistics of each quantile are picked from running counts
    of the different values, so no task ever holds all of them. NULL values do not count
    (a group with nothing else is left out); without groups there is always one row.
    """
    group = group or []
    values = df.select(*group, F.col(value).cast("double").alias("_v"))
    return pick_quantiles(running_counts(values, "_v", group), "_v", probabilities, group)


def pick_quantiles(running: DataFrame, value: str, probabilities: list[float], group: list[str]) -> DataFrame:
    """``quantiles`` per group from :func:`running_counts`."""
    picks = []
    for i, p in enumerate(probabilities):
        place = F.lit(float(p)) * (F.col("_n") - 1)
        for name, k in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            here = (F.col("_cum") > k) & (F.col("_cum") - F.col("_c") <= k)
            picks.append(F.max(F.when(here, F.col(value))).alias(f"_{name}{i}"))
    found = running.groupBy(*group).agg(F.max("_n").alias("_n"), *picks)
    out = []
    for i, p in enumerate(probabilities):
        place = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        out.append(F.when(low == high, low).otherwise(between))
    return found.select(*group, F.array(*out).alias("quantiles"))


def average_ranks(df: DataFrame, value: str, out_col: str, group: list[str] | None = None) -> DataFrame:
    """Adds ``out_col``: the 1-based rank of ``value`` in its group, with ties sharing their mean rank.

    NULL values get a NULL rank.
    """
    group = group or []
    ranks = running_counts(df, value, group).select(
        *group, value, (F.col("_cum") - (F.col("_c") - 1) / 2.0).cast("double").alias(out_col)
    )
    return df.join(ranks, [*group, value], "left")
