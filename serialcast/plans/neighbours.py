"""The rows of one table that lie nearest to each row of another, exactly and without comparing all pairs.

Points are put in order along a curve that keeps near ones together, and cut into cells
of some hundred. The best of a query's own cell bound how far its neighbours can be;
only cells whose bounding box reaches into that distance are searched then. A cell's
points and a bounded number of its queries meet in one group, which passes on only the
pairs that can count.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialcast.constants import DEFAULT_N, TARGET, numeric_features
from serialcast.functions.text import clean_text
from serialcast.operators.ranking import exact_quantiles, global_running_sum
from serialcast.operators.targets import paid_episode_counts
from serialcast.plans.datasets import CohortInputs

NEIGHBOURS = 5
CELL_ROWS = 512
GROUP_QUERIES = 1024
DECIMALS = 9
# A little more than rounding can move a distance.
_SLACK = 10.0 ** (1 - DECIMALS)
_LEVEL_BITS = 8


def _curve(axes: list[str], spans: list[tuple[float, float]]) -> Column:
    """Place on a Z-order curve: the bits of all axes' levels, in turn."""
    out = []
    for k, (axis, (low, high)) in enumerate(zip(axes, spans, strict=True)):
        top = (1 << _LEVEL_BITS) - 1
        share = (F.col(axis) - F.lit(low)) / F.lit((high - low) or 1.0)
        level = F.least(F.greatest(share * top, F.lit(0.0)), F.lit(float(top))).cast("long")
        for bit in range(_LEVEL_BITS):
            out.append(F.shiftleft(F.shiftright(level, bit).bitwiseAND(1), bit * len(axes) + k))
    return reduce(add, out)


def _best(pairs: DataFrame, axes: list[str], k: int) -> DataFrame:
    """The ``k`` nearest per query with their ``rank``; Spark drops the others before the shuffle."""
    order = Window.partitionBy(*axes).orderBy("distance", "id")
    return pairs.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)


def _pairs_in_cells(asked: DataFrame, held: DataFrame, axes: list[str], k: int) -> DataFrame:
    """``axes, id, distance``: per query and cell asked for, at least the ``k`` nearest of the cell's points.

    Points at the same distance as the last of them come along. Queries of one cell are
    dealt to groups of about ``GROUP_QUERIES``, each with a copy of the cell's points.
    """
    groups = asked.groupBy("cell").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("_groups"))
    dealt = asked.join(groups, "cell").select("cell", F.pmod(F.xxhash64(*axes), "_groups").alias("_group"), *axes)
    ends = [f"_{a}" for a in axes]
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups") - 1))
    copies = held.join(groups, "cell").select(F.col("cell").alias("_cell"), each.alias("_group"), "id", *ends)

    def closest(queries: pa.Table, points: pa.Table) -> pa.Table:
        squares = np.zeros((queries.num_rows, points.num_rows))
        for a, b in zip(axes, ends, strict=True):
            squares += (queries[a].to_numpy()[:, None] - points[b].to_numpy()[None, :]) ** 2
        far = np.sqrt(squares)
        if points.num_rows > k:
            kth = np.partition(far, k - 1, axis=1)[:, k - 1 : k]
            left, right = np.nonzero(far <= kth + _SLACK)
        else:
            left, right = np.nonzero(far >= 0)
        found = [queries[a].take(pa.array(left)) for a in axes] + [points[c].take(pa.array(right)) for c in ("id", *ends)]
        return pa.table(found, names=[*axes, "id", *ends])

    schema = ", ".join([*[f"{a} double" for a in axes], "id string", *[f"{b} double" for b in ends]])
    met = dealt.groupBy("cell", "_group").cogroup(copies.groupBy("_cell", "_group"))
    distance = F.round(F.sqrt(reduce(add, [(F.col(a) - F.col(b)) ** 2 for a, b in zip(axes, ends, strict=True)])), DECIMALS)
    return met.applyInArrow(closest, schema).select(*axes, "id", distance.alias("distance"))


def nearest(queries: DataFrame, points: DataFrame, axes: list[str], k: int = NEIGHBOURS, cell_rows: int = CELL_ROWS, keep=None) -> DataFrame:
    """``axes, rank, id, distance``: the ``k`` nearest ``points`` (``id`` and axes) of each different query.

    Distances are Euclidean and rounded to ``DECIMALS``; ties go to the smallest id. There are
    fewer than ``k`` only if there are fewer points.
    """
    keep = keep or (lambda df: df)
    ends = points.agg(F.count("*"), *[f(a) for a in axes for f in (F.min, F.max)]).first()
    spans = [(ends[1 + 2 * i] or 0.0, ends[2 + 2 * i] or 0.0) for i in range(len(axes))]
    both = points.select("id", *axes, F.lit(1).alias("_point")).unionByName(
        queries.select(*axes).distinct().withColumns({"id": F.lit(None).cast("string"), "_point": F.lit(0)})
    )
    placed = global_running_sum(both.withColumn("_curve", _curve(axes, spans)), ["_curve", "_point", "id", *axes], "_point", "_place")
    # The last cell takes the rest, so that each has ``cell_rows`` points or all there are.
    last = max(ends[0] // max(cell_rows, k) - 1, 0)
    cell = F.least(F.floor(F.greatest(F.col("_place") - 1, F.lit(0)) / max(cell_rows, k)), F.lit(last))
    placed = keep(placed.select("id", *axes, "_point", cell.cast("long").alias("cell")))
    asked = placed.where("_point = 0").select(*axes, "cell")
    held = placed.where("_point = 1").select("id", "cell", *[F.col(a).alias(f"_{a}") for a in axes])

    own = _pairs_in_cells(asked, held, axes, k)
    reach = keep(_best(own, axes, k).groupBy(*axes).agg(F.max("distance").alias("_reach")))

    boxes = held.groupBy("cell").agg(*[f(f"_{a}").alias(f"{n}_{a}") for a in axes for n, f in (("low", F.min), ("high", F.max))])
    outside = [F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) ** 2 for a in axes]
    # Queries meet cells here, not points: one small row per some hundred points goes to every task.
    near = reach.join(F.broadcast(boxes), F.sqrt(reduce(add, outside)) <= F.col("_reach") + _SLACK)
    found = _pairs_in_cells(keep(near.select(*axes, "cell")), held, axes, k)
    return _best(found, axes, k).select(*axes, "rank", "id", "distance")


def _scaled(labeled: DataFrame, features: list[str]) -> list[Column]:
    """Each feature as ln(1 + value) in units of its deviation over the labeled rows.

    NULL and negative values are taken as the median of the labeled rows' other values.
    """
    known = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    medians = exact_quantiles(labeled.select(known).where("value >= 0"), "value", [0.5], ["feature"]).collect()
    median = {r["feature"]: r["quantiles"][0] for r in medians}
    logs = []
    for c in features:
        value = F.col(c).cast("double")
        logs.append(F.log1p(F.when(value >= 0, value).otherwise(F.lit(median.get(c, 0.0)))))
    spread = labeled.agg(*[F.stddev_pop(v) for v in logs]).first()
    return [(v / F.lit(s or 1.0)).alias(f"v{i}") for i, (v, s) in enumerate(zip(logs, spread, strict=True))]


def comparable_serials(free: DataFrame, labeled: DataFrame, paid: CohortInputs, n: int = DEFAULT_N, k: int = NEIGHBOURS, keep=None) -> DataFrame:
    """Per free serial, the ``k`` finished paid serials most like it in their early episodes, and how they sold."""
    keep = keep or (lambda df: df)
    scaled = _scaled(labeled, numeric_features(n))
    axes = [f"v{i}" for i in range(len(scaled))]
    asked = keep(free.select("novel_id", *scaled))
    found = nearest(asked, labeled.select(F.col("novel_id").alias("id"), *scaled), axes, k, keep=keep)
    titles = paid.first_novels_with("title").select(F.col("novel_id").alias("id"), clean_text("title").alias("paid_title"))
    counts = paid_episode_counts(paid.first_novels_with("chapter_count"), paid.episodes).select(
        F.col("novel_id").alias("id"), "paid_episodes"
    )
    sold = labeled.select(F.col("novel_id").alias("id"), TARGET).join(titles, "id").join(counts, "id")
    return asked.join(found, axes).join(sold, "id").select(
        "novel_id", "rank", F.col("id").alias("paid_novel_id"), "distance", "paid_title", "paid_episodes", TARGET
    )
