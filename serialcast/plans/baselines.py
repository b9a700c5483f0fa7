"""Baseline predictors of purchases per paid episode.

Both fit to a one-row parameter table computed by a single aggregate over the
training rows; scoring reads that row once and applies its numbers as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialcast.constants import DEFAULT_N, TARGET
from serialcast.operators.ranking import exact_quantiles


@dataclass
class FittedParams:
    """A fitted model whose parameters are one row; adds ``prediction`` when scoring."""

    name: str
    params: DataFrame
    expression: object  # callable(params columns) -> Column

    def values(self) -> dict:
        """The fitted parameters (computed once)."""
        if not hasattr(self, "_values"):
            row = self.params.first()
            self._values = {c: (None if row is None else row[c]) for c in self.params.columns}
        return self._values

    def transform(self, df: DataFrame) -> DataFrame:
        params = [F.lit(v).cast("double").alias(c) for c, v in self.values().items()]
        return df.select("*", *params).withColumn("prediction", self.expression()).drop(*self.params.columns)


class MedianBaseline:
    """Predicts the training median target (linear interpolation) for every row."""

    name = "median_baseline"

    def __init__(self, target: str = TARGET):
        self.target = target

    def fit(self, train: DataFrame) -> FittedParams:
        params = exact_quantiles(train, self.target, [0.5]).select(F.col("quantiles")[0].alias("_median"))
        return FittedParams(self.name, params, lambda: F.col("_median").cast("double"))


class LogLogBaseline:
    """Least-squares line of ln(1 + target) on ln(1 + early views), mapped back with expm1.

    Views below 0 count as 0. If all training rows have equal views, the line is level.
    """

    name = "loglog_baseline"

    def __init__(self, n: int = DEFAULT_N, target: str = TARGET):
        self.feature = f"free_views_1_{n}"
        self.target = target

    def log_views(self) -> Column:
        """ln(1 + early views) of a row."""
        views = F.col(self.feature).cast("double")
        return F.log1p(F.when(views < 0, 0.0).otherwise(views))

    def fit(self, train: DataFrame) -> FittedParams:
        y = F.log1p(F.col(self.target).cast("double"))
        x = self.log_views()
        params = train.agg(
            F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("_slope"),
            F.coalesce(F.regr_intercept(y, x), F.avg(y)).alias("_intercept"),
        )

        def expression():
            return F.expm1(F.col("_intercept") + F.col("_slope") * self.log_views())

        return FittedParams(self.name, params, expression)

    def coefficients(self, train: DataFrame) -> DataFrame:
        """One row ``slope, intercept`` of the fitted line."""
        return self.fit(train).params.select(
            F.col("_slope").alias("slope"), F.col("_intercept").alias("intercept")
        )
