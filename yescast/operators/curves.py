"""Precision and recall over all decision thresholds, and what follows from them.

The operators take labelled predictions: rows of ``is_accept`` and ``prediction`` that ``usable`` lets through.
The exact ones also take rows that stand for many, with the counts ``accepts`` and ``declines`` for ``is_accept``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yescast.functions.metrics import Objective, metric_columns, confusion_aggregates
from yescast.functions.sql_text import double_array_literal
from yescast.functions.values import is_finite
from yescast.operators.cuts import constant_array, with_bin_index
from yescast.operators.lookup import skew_safe_join, broadcast_if_small
from yescast.operators.ordering import with_running_aggregates
from yescast.operators.sampling import SEED
from yescast.runtime import sketch_merge_salt

# Scores this close to the best count as equally good.
THRESHOLD_TOLERANCE = 1e-12

ROWS_PER_SLICE = 50_000

# The slices' borders come from a sample of predictions, of which at most 80 MB are fetched.
_MAX_SAMPLE_ROWS = 10_000_000
_SAMPLES_PER_PARTITION = 20

# An estimate cuts the accepted rows of a group into so many parts, each cut right to a quarter of a part.
_NUM_QUANTILE_BINS = 1000
_QUANTILE_ACCURACY = 8 * _NUM_QUANTILE_BINS
_QUANTILES_PER_SALT = 4 * _NUM_QUANTILE_BINS


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """The rows that can be judged: a label of 0 or 1 and a finite prediction."""
    return predictions.filter(
        F.col("is_accept").isin(0, 1) & is_finite(F.col("prediction"))
    )


def sample_for_partitioning(rows: DataFrame, n_rows: int) -> DataFrame | None:
    """Enough of so many rows to tell where to slice their predictions; None if they fit into one slice."""
    if n_rows <= ROWS_PER_SLICE:
        return None
    return rows.sample(
        min(1.0, _SAMPLES_PER_PARTITION / ROWS_PER_SLICE, _MAX_SAMPLE_ROWS / n_rows),
        SEED,
    )


def compute_partition_bounds(sample: DataFrame | None) -> Sequence[float]:
    """Quantiles of the negated predictions. They only balance the tasks; no result depends on them."""
    if sample is None:
        return []
    drawn = sample.selectExpr("-prediction").limit(_MAX_SAMPLE_ROWS).toArrow()[0]
    return np.unique(np.sort(drawn)[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION])


def counts_by_score(
    labelled: DataFrame, groups: Sequence[str], borders: Sequence[float] | None = None
) -> tuple[DataFrame, int]:
    """``accepts`` and ``declines`` per group and distinct prediction, in slices; and the number of slices.

    ``slice_no`` counts from the highest predictions down. The slices are quantiles of all rows, so no group
    has much more than ``ROWS_PER_SLICE`` in one; tied predictions have shrunk to one row before they meet.
    Given the ``slice_borders``, the rows are read only once.
    """
    if borders is None:
        borders = compute_partition_bounds(
            sample_for_partitioning(labelled, labelled.count())
        )
    counts = labelled.groupBy(*groups, "prediction").agg(*_label_counts(labelled))
    cuts = constant_array(labelled.sparkSession, borders)
    return (
        with_bin_index(counts, "slice_no", -F.col("prediction"), cuts, len(borders)),
        len(borders) + 1,
    )


def threshold_counts(
    labelled: DataFrame, groups: Sequence[str], borders: Sequence[float] | None = None
) -> DataFrame:
    """Per group and distinct prediction: the ``tp`` and ``fp`` at or above it, and the group's ``n_accepts``."""
    counts, _ = counts_by_score(labelled, groups, borders)
    folds = {"tp": (F.sum, F.col("accepts")), "fp": (F.sum, F.col("declines"))}
    return with_running_aggregates(
        counts,
        groups,
        "slice_no",
        F.desc("prediction"),
        folds,
        totals={"n_accepts": "tp"},
    )


def ranking_aggregates(
    labelled: DataFrame, groups: Sequence[str], borders: Sequence[float] | None = None
) -> DataFrame:
    """Per group: all ``metrics.tallies``, the ``precision_sum`` of exact average precision, and n_thresholds."""
    return (
        threshold_counts(labelled, groups, borders)
        .selectExpr(
            *groups, "prediction", "accepts", "declines", "tp / (tp + fp) AS precision"
        )
        .groupBy(*groups)
        .agg(
            *confusion_aggregates("accepts", "declines"),
            F.expr("sum(accepts * precision) AS precision_sum"),
            F.count("*").alias("n_thresholds"),
        )
    )


def best_thresholds(
    labelled: DataFrame, groups: Sequence[str], objectives: Sequence[Objective]
) -> DataFrame:
    """Per group and F-score objective, the greatest threshold that scores best, with tp, fp, fn and score."""
    curve = threshold_counts(labelled, groups).select(
        "*",
        F.col("prediction").alias("threshold"),
        *metric_columns("fn", *(objective.metric for objective in objectives)),
    )

    def is_near_best(score: str, *within: str) -> Column:
        return (
            F.max(score).over(Window.partitionBy(*groups, *within)) - F.col(score)
            <= THRESHOLD_TOLERANCE
        )

    # Only what is near the best of its own slice can be near the best of all, and of equal scores only one.
    contenders = {
        o.name: F.when(is_near_best(o.metric, "slice_no"), F.col(o.metric))
        for o in objectives
    }
    finalists = (
        curve.withColumns(
            {**contenders, "point": F.struct("threshold", "tp", "fp", "fn")}
        )
        .unpivot([*groups, "point"], list(contenders), "objective", "score")
        .filter("score IS NOT NULL")
        .groupBy(*groups, "objective", "score")
        .agg(F.max("point").alias("point"))
    )
    return (
        finalists.withColumn("is_near_best", is_near_best("score", "objective"))
        .filter("is_near_best")
        .groupBy(*groups, "objective")
        .agg(F.max(F.struct("point", "score")).alias("best"))
        .select(*groups, "objective", "best.point.*", "best.score")
    )


def estimate_average_precision(labelled: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: exact n and n_accepts, and average_precision_estimate from two scans and no sort of the rows.

    The first scan sketches quantiles of the accepted rows' predictions. The second counts the rows on each
    quantile, whose precision is then exact, and the rows between two, which hold about a thousandth of the
    recall and get the mean of the best and the worst precision they can have. That keeps the error under 0.01.
    """
    labelled = labelled.select(
        F.struct(*groups).alias("group"), "is_accept", "prediction"
    )
    cuts = estimate_quantiles(labelled.filter("is_accept = 1"), "group")
    rows = skew_safe_join(labelled, broadcast_if_small(cuts), "group")
    bins = (
        with_bin_index(
            rows, "passed", F.col("prediction"), F.col("cuts"), _NUM_QUANTILE_BINS + 1
        )
        .groupBy(
            "group", "passed", F.expr("get(cuts, passed - 1) <=> prediction AS on_cut")
        )
        .agg(*_label_counts(labelled))
    )
    from_top = Window.partitionBy("group").orderBy(F.desc("passed"), "on_cut")
    best = "try_divide(tp, tp + fp - declines)"
    worst = "(tp - accepts + 1) / (tp - accepts + 1 + fp)"
    return (
        bins.withColumns(
            {
                "tp": F.sum("accepts").over(from_top),
                "fp": F.sum("declines").over(from_top),
            }
        )
        .groupBy("group")
        .agg(
            F.expr("sum(accepts + declines) AS n"),
            F.expr("sum(accepts) AS n_accepts"),
            F.expr(
                f"sum(accepts * if(on_cut, tp / (tp + fp), ({best} + {worst}) / 2)) AS precision_sum"
            ),
        )
        .select("group.*", "n", "n_accepts", *metric_columns("average_precision"))
        .withColumnRenamed("average_precision", "average_precision_estimate")
    )


def estimate_quantiles(rows: DataFrame, group: str) -> DataFrame:
    """Per group, the ``cuts`` that divide its predictions into a thousand equal parts, with the least and greatest.

    SQL cannot merge these sketches in two steps. So each lane of tasks merges its own and passes on evenly spaced
    quantiles, weighted by its rows, and no task has to merge the sketches of the whole scan.
    """
    n = _QUANTILES_PER_SALT
    in_lane = double_array_literal([0, *(np.arange(n) + 0.5) / n, 1])
    sketch = F.expr(
        f"percentile_approx(prediction, {in_lane}, {_QUANTILE_ACCURACY}) AS points"
    )
    lanes = rows.groupBy(group, sketch_merge_salt()).agg(
        sketch, F.count("*").alias("n_rows")
    )
    points = lanes.select(
        group, "n_rows", F.posexplode("points").alias("place", "point")
    )

    # A lane's least and greatest value stand for next to no rows; they are there to be the outer cuts.
    weight = F.expr(f"if(place BETWEEN 1 AND {n}, n_rows, 1L)")
    whole = Window.partitionBy(group)
    reached = F.sum(weight).over(
        whole.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(weight).over(whole)
    after, before = (
        F.floor(so_far / total * _NUM_QUANTILE_BINS)
        for so_far in (reached, reached - weight)
    )
    n_cuts = (after - F.when(reached > weight, before).otherwise(-1)).cast("int")
    on_points = points.select(
        group, F.array_repeat("point", n_cuts).alias("cuts")
    ).filter("size(cuts) > 0")
    return on_points.groupBy(group).agg(
        F.sort_array(F.flatten(F.collect_list("cuts"))).alias("cuts")
    )


def _label_counts(labelled: DataFrame) -> list[Column]:
    if "is_accept" not in labelled.columns:
        return [F.sum(name).alias(name) for name in ("accepts", "declines")]
    return [
        F.expr("sum(is_accept) AS accepts"),
        F.expr("sum(1 - is_accept) AS declines"),
    ]
