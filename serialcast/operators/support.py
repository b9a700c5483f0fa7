"""Support bounds and bands: how well the training data covers a novel's views.

The bounds are two quantiles of early views over the labeled set. A novel whose
views fall outside them is *sparse*: the model saw few training novels like it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import BAND_ABOVE, BAND_BELOW, BAND_NORMAL, SUPPORT_QUANTILES
from serialcast.operators.ranking import exact_quantiles


def support_bounds(df: DataFrame, column: str, quantiles: tuple[float, float] = SUPPORT_QUANTILES) -> DataFrame:
    """One row ``lower, upper``: exact, linearly interpolated quantiles of ``column``."""
    found = exact_quantiles(df, column, list(quantiles))
    return found.select(F.col("quantiles")[0].alias("lower"), F.col("quantiles")[1].alias("upper"))


def approx_support_bounds(
    df: DataFrame,
    column: str,
    quantiles: tuple[float, float] = SUPPORT_QUANTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Like :func:`support_bounds` from a mergeable sketch (rank error about n/accuracy)."""
    q = F.percentile_approx(F.col(column).cast("double"), [float(p) for p in quantiles], accuracy)
    return df.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("double").alias("lower"), F.col("_q")[1].cast("double").alias("upper")
    )


def band_of(value, lower, upper):
    """Band label of a value against bounds; bounds themselves and NULL are normal."""
    v = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    return (
        F.when(v < lower, F.lit(BAND_BELOW))
        .when(v > upper, F.lit(BAND_ABOVE))
        .otherwise(F.lit(BAND_NORMAL))
    )


def bound_values(bounds: DataFrame) -> tuple[F.Column, F.Column]:
    """The two numbers of a one-row bounds table, as double literals."""
    row = bounds.select("lower", "upper").first()
    lower, upper = (None, None) if row is None else (row["lower"], row["upper"])
    return F.lit(lower).cast("double"), F.lit(upper).cast("double")


def support_band(df: DataFrame, bounds: DataFrame, column: str = "free_views_1_10") -> DataFrame:
    """Adds ``support_band`` to every row. ``bounds`` is the one-row bounds table."""
    lower, upper = bound_values(bounds)
    return df.withColumn("support_band", band_of(F.col(column), lower, upper))


def band_distribution(banded: DataFrame) -> DataFrame:
    """Count and percentage of rows per band."""
    counts = banded.groupBy("support_band").agg(F.count("*").alias("count"))
    total = banded.agg(F.count("*").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "support_band",
        F.col("count").cast("long"),
        (F.col("count") / F.col("_total") * 100).cast("double").alias("pct"),
    )
