"""Regressors of purchases per paid episode, as MLlib pipelines.

Every candidate learns ln(1 + target) from one 0/1 indicator per training genre
token plus the five numeric features, and predicts back through expm1. The
numeric features are either *prepared* (training median in place of missing values
and of those without a logarithm, ln(1 + x), standardised with the training mean
and population deviation) or passed *raw*
with missing values set to -1, below any real ratio, for tree learners that
cannot take NULL.

Preparation statistics are computed from the training rows by one aggregate
and baked into a ``SQLTransformer`` statement, so a fitted pipeline is a plain
``PipelineModel``: it scores without a target column and survives save/load.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import DEFAULT_N, DEFAULT_SEED, TARGET, numeric_features
from serialcast.functions.text import tokenize_genres
from serialcast.operators.ranking import exact_quantiles

LABEL = "_label"
GENRE_TOKENS = "_genre_tokens"
GENRE_VECTOR = "_genre_vector"
FEATURES = "_features"
LOG_PREDICTION = "_log_prediction"
ROWS_PER_TASK = 100_000
# Driver memory of one tree node while its forest grows.
NODE_BYTES = 300


def with_label(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Adds the learning label ln(1 + target)."""
    return df.withColumn(LABEL, F.log1p(F.col(target).cast("double")))


def _in_fixed_layout(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``rows``, dealt to tasks and sorted by their values.

    Tree learners sample by task and position. This layout follows from the rows
    alone, so the same rows give the same model however they were stored.
    """
    rows = rows.select(*columns)
    tasks = 1 + rows.count() // ROWS_PER_TASK
    return rows.repartition(tasks, *columns).sortWithinPartitions(*columns)


# ---------------------------------------------------------------- genre indicators


def genre_vocabulary(train: DataFrame) -> DataFrame:
    """Distinct genre tokens of the training rows (one column ``token``)."""
    return train.select(F.explode(tokenize_genres("genres")).alias("token")).distinct()


def genre_multi_hot(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``novel_id, token`` for every vocabulary token among a row's tokens (a repeat counts once)."""
    tokens = rows.select("novel_id", F.explode(F.array_distinct(tokenize_genres("genres"))).alias("token"))
    return tokens.join(genre_vocabulary(train), "token").select("novel_id", "token")


def _tokens_stage() -> SQLTransformer:
    # Same rule as tokenize_genres: comma split, Unicode white space stripped, empty tokens dropped.
    return SQLTransformer(
        statement=(
            "SELECT *, filter(transform(split(coalesce(genres, ''), ','), "
            "t -> regexp_replace(t, '(?U)^\\\\s+|\\\\s+$', '')), t -> t != '') AS "
            f"{GENRE_TOKENS} FROM __THIS__"
        )
    )


# ---------------------------------------------------------------- numeric preparation


@dataclass
class ScalingFit:
    """Training statistics of the prepared numeric features."""

    features: list[str]
    medians: list[float | None]
    means: list[float]
    deviations: list[float]

    def expressions(self) -> list[str]:
        out = []
        for f, m, mu, sd in zip(self.features, self.medians, self.means, self.deviations):
            fill = "NULL" if m is None else repr(float(m))
            out.append(f"(log1p(coalesce({_usable(f)}, {fill})) - {mu!r}) / {sd!r} AS {f}__prep")
        return out


def _usable(feature: str) -> str:
    """SQL of a feature's value, NULL if ln(1 + value) does not exist.

    A first episode with a miscounted -1 views makes a retention far below zero.
    """
    value = f"CAST({feature} AS DOUBLE)"
    return f"CASE WHEN {value} > -1 THEN {value} END"


def fit_scaling(train: DataFrame, features: list[str]) -> ScalingFit:
    """Medians (exact, unusable values skipped), then mean and population deviation of ln(1 + filled)."""
    pairs = [F.struct(F.lit(f).alias("feature"), F.expr(_usable(f)).alias("value")) for f in features]
    found = exact_quantiles(train.select(F.inline(F.array(*pairs))), "value", [0.5], ["feature"]).collect()
    median_of = {row["feature"]: row["quantiles"][0] for row in found}
    medians = [median_of.get(f) for f in features]
    z = [
        F.log1p(F.coalesce(F.expr(_usable(f)), F.lit(m).cast("double"))).alias(f)
        for f, m in zip(features, medians)
    ]
    zs = train.select(*z)
    mom = zs.agg(
        *[F.avg(f).alias(f"{f}_mu") for f in features], *[F.stddev_pop(f).alias(f"{f}_sd") for f in features]
    ).first()
    means = [float(mom[f"{f}_mu"] or 0.0) for f in features]
    devs = []
    for f in features:
        sd = mom[f"{f}_sd"]
        devs.append(1.0 if sd is None or sd == 0 or math.isnan(sd) else float(sd))
    return ScalingFit(features, medians, means, devs)


def impute_log_scale(train: DataFrame, rows: DataFrame, features: list[str]) -> DataFrame:
    """``novel_id, feature, value``: prepared values of ``rows`` under the training fit."""
    fit = fit_scaling(train, features)
    prepared = rows.selectExpr("novel_id", *fit.expressions())
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__prep").alias("value")) for f in features])
    return prepared.select("novel_id", F.inline(pairs))


# ---------------------------------------------------------------- estimators


@dataclass
class FittedModel:
    """A fitted log-target pipeline; ``transform`` adds ``prediction`` (original scale)."""

    name: str
    model: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        internal = [GENRE_TOKENS, GENRE_VECTOR, FEATURES, LOG_PREDICTION]
        out = self.model.transform(df)
        return out.drop(*[c for c in out.columns if c in internal or c.endswith("__prep")])

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, name: str, path: str) -> "FittedModel":
        return cls(name, PipelineModel.load(path))


class LogTargetRegressor:
    """Fits any MLlib regressor to ln(1 + target) on genre indicators plus numeric features.

    ``prepared=True`` feeds the impute/log/scale features (learners that cannot
    take missing values); ``False`` feeds the raw features with NULL as -1.
    ``make_estimator(label_stats)`` builds the regressor for one fit from the
    training rows' label count, mean and deviation, so penalties can depend on them.
    ``driver_bytes`` is the most driver memory that one fit takes, 0 if that is little.
    """

    def __init__(
        self, name: str, make_estimator, prepared: bool, n: int = DEFAULT_N, target: str = TARGET, driver_bytes: int = 0
    ):
        self.name = name
        self.make_estimator = make_estimator
        self.prepared = prepared
        self.features = numeric_features(n)
        self.target = target
        self.driver_bytes = driver_bytes

    def fit(self, train: DataFrame) -> FittedModel:
        labeled = _in_fixed_layout(with_label(train, self.target), ["genres", *self.features, LABEL])
        if self.prepared:
            prep_exprs = fit_scaling(labeled, self.features).expressions()
        else:
            prep_exprs = [f"CAST(coalesce(CAST({f} AS DOUBLE), -1.0) AS DOUBLE) AS {f}__prep" for f in self.features]
        prep = SQLTransformer(statement=f"SELECT *, {', '.join(prep_exprs)} FROM __THIS__")
        stats = labeled.agg(F.count("*").alias("n"), F.stddev_pop(LABEL).alias("sd"), F.avg(LABEL).alias("mu")).first()
        estimator = self.make_estimator(stats)
        estimator.setFeaturesCol(FEATURES).setLabelCol(LABEL).setPredictionCol(LOG_PREDICTION)
        tokens = _tokens_stage()
        # Every token seen in training gets an indicator, in a fixed order; the empty token never occurs.
        seen = tokens.transform(labeled).select(F.explode(GENRE_TOKENS)).distinct().collect()
        vocabulary = sorted(row[0] for row in seen) or [""]
        indicators = CountVectorizerModel.from_vocabulary(vocabulary, GENRE_TOKENS, GENRE_VECTOR, minTF=1.0, binary=True)
        stages = [
            tokens,
            indicators,
            prep,
            VectorAssembler(inputCols=[GENRE_VECTOR, *[f"{f}__prep" for f in self.features]], outputCol=FEATURES),
            estimator,
            SQLTransformer(statement=f"SELECT *, expm1({LOG_PREDICTION}) AS prediction FROM __THIS__"),
        ]
        return FittedModel(self.name, Pipeline(stages=stages).fit(labeled))


def _label_sd(stats) -> float:
    sd = stats["sd"]
    return 1.0 if sd is None or sd == 0 or math.isnan(sd) else float(sd)


def ridge(alpha: float = 1.0, n: int = DEFAULT_N) -> LogTargetRegressor:
    """Ridge: minimises sum of squared residuals + alpha * |w|^2, intercept unpenalised.

    MLlib scales the L2 term by the label deviation s and divides the loss by
    2 * rows, so the equivalent ``regParam`` is alpha * s / rows.
    """

    def make(stats):
        reg = alpha * _label_sd(stats) / max(int(stats["n"]), 1)
        return LinearRegression(
            regParam=reg,
            elasticNetParam=0.0,
            standardization=False,
            solver="l-bfgs",
            fitIntercept=True,
            maxIter=1000,
            tol=1e-10,
        )

    return LogTargetRegressor("ridge", make, prepared=True, n=n)


def elastic_net(alpha: float = 0.01, l1_ratio: float = 0.5, n: int = DEFAULT_N, max_iter: int = 5000) -> LogTargetRegressor:
    """Elastic net: (1 / 2n) * SSR + alpha * r * |w|_1 + alpha * (1 - r) / 2 * |w|^2.

    With label deviation s, MLlib's equivalent is ``regParam = alpha * (r + (1 - r) * s)``
    and ``elasticNetParam = alpha * r / regParam``.
    """

    def make(stats):
        s = _label_sd(stats)
        reg = alpha * (l1_ratio + (1 - l1_ratio) * s)
        return LinearRegression(
            regParam=reg,
            elasticNetParam=alpha * l1_ratio / reg,
            standardization=False,
            solver="l-bfgs",
            fitIntercept=True,
            maxIter=max_iter,
            tol=1e-10,
        )

    return LogTargetRegressor("elasticnet", make, prepared=True, n=n)


def random_forest(
    num_trees: int = 300, min_rows_per_leaf: int = 2, max_depth: int = 12, seed: int = DEFAULT_SEED, n: int = DEFAULT_N
) -> LogTargetRegressor:
    """Random forest on prepared features; every split considers all features."""

    def make(stats):
        return RandomForestRegressor(
            numTrees=num_trees,
            minInstancesPerNode=min_rows_per_leaf,
            maxDepth=max_depth,
            featureSubsetStrategy="all",
            seed=seed,
            # Rows remember their node in every tree, instead of walking all trees for each group of nodes.
            cacheNodeIds=True,
        )

    # All nodes of all trees are on the driver until the fit ends. Their number is bounded by the depth.
    nodes = num_trees * 2 ** (max_depth + 1)
    return LogTargetRegressor("random_forest", make, prepared=True, n=n, driver_bytes=nodes * NODE_BYTES)


def boosted_trees(
    rounds: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 5,
    min_rows_per_leaf: int = 20,
    max_bins: int = 255,
    seed: int = DEFAULT_SEED,
    n: int = DEFAULT_N,
) -> LogTargetRegressor:
    """Gradient-boosted trees on raw features (missing values as -1)."""

    def make(stats):
        return GBTRegressor(
            maxIter=rounds,
            stepSize=learning_rate,
            maxDepth=max_depth,
            minInstancesPerNode=min_rows_per_leaf,
            maxBins=max_bins,
            seed=seed,
        )

    return LogTargetRegressor("hist_gbr", make, prepared=False, n=n)


def candidates(n: int = DEFAULT_N) -> list[LogTargetRegressor]:
    """The four candidates, in the order ties are broken."""
    return [ridge(n=n), elastic_net(n=n), random_forest(n=n), boosted_trees(n=n)]
