"""Calibration of model scores to acceptance rates, fitted for many models at once.

Both methods take labelled predictions: rows of ``is_accept`` and ``prediction`` that pass
``curves.filter_valid_predictions``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yescast.operators.columns import union_by_name
from yescast.operators.curves import counts_by_score
from yescast.operators.cuts import constant_array, with_bin_index
from yescast.operators.lookup import skew_safe_join, is_broadcastable
from yescast.runtime import collect_bounded, get_configured_limit, reliable_checkpoint

Knots = Sequence[tuple[float, float]]

MAX_KNOTS = 100_000

_STEP_COLUMNS = ("min_prediction", "max_prediction", "n", "n_accepts")
_PARTITIONS_PER_MERGE = 256

_MAX_NEWTON_PASSES = 200
_NEWTON_TOLERANCE = 1e-10


def fit_isotonic(labelled: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Fit a least-squares isotonic regression of label on prediction, returning one row per group and step.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each range partition
    is therefore reduced to a few steps independently, and adjacent partitions are then merged hierarchically.
    """
    counts, n_partitions = counts_by_score(labelled, groups)
    steps = counts.selectExpr(
        *groups,
        "slice_no",
        "prediction AS min_prediction",
        "prediction AS max_prediction",
        "accepts + declines AS n",
        "accepts AS n_accepts",
    )
    schema = steps.schema.toNullable()
    steps = steps.groupBy(*groups, "slice_no").applyInArrow(
        _pool_adjacent_violators, schema
    )
    while n_partitions > 1:
        n_partitions = -(-n_partitions // _PARTITIONS_PER_MERGE)
        merged_df = steps.withColumn(
            "slice_no", F.expr(f"int(slice_no div {_PARTITIONS_PER_MERGE})")
        )
        steps = merged_df.groupBy(*groups, "slice_no").applyInArrow(
            _pool_adjacent_violators, schema
        )
    step_no = F.row_number().over(Window.partitionBy(*groups).orderBy("min_prediction"))
    return steps.select(
        *groups,
        step_no.alias("step_no"),
        *_STEP_COLUMNS,
        F.expr("n_accepts / n AS calibrated_rate"),
    )


def isotonic_knots(steps: DataFrame) -> Knots:
    """Collect one model's steps as the (score, rate) knots used for interpolation during scoring."""
    endpoints = steps.selectExpr(
        "explode(array_distinct(array(min_prediction, max_prediction)))",
        "calibrated_rate",
    )
    knots = collect_bounded(
        endpoints, get_configured_limit("maxKnots", MAX_KNOTS), "calibration knots"
    )
    return tuple(sorted(map(tuple, knots)))


def with_interpolation(
    df: DataFrame, output_col: str, score_col: str, knots: Knots
) -> DataFrame:
    """Add the score interpolated linearly between knots, clamped at both ends and unchanged if there are no knots."""
    if not knots:
        return df.withColumn(output_col, F.col(score_col))
    scores, rates = (
        constant_array(df.sparkSession, values) for values in zip(*knots, strict=True)
    )
    lower_index = F.col("_passed") - 1
    upper_index = F.col("_passed")
    neighbours = {
        "_x0": F.get(scores, lower_index),
        "_x1": F.get(scores, upper_index),
        "_y0": F.get(rates, lower_index),
        "_y1": F.get(rates, upper_index),
    }
    rate_sql = f"""
        CASE WHEN {score_col} IS NULL THEN NULL
             WHEN _x0 IS NULL THEN _y1
             WHEN _x1 IS NULL THEN _y0
             ELSE least(_y0 + ({score_col} - _x0) / (_x1 - _x0) * (_y1 - _y0), _y1) END"""
    binned_df = with_bin_index(
        df, "_passed", F.col(score_col), scores, len(knots)
    ).withColumns(neighbours)
    return binned_df.withColumn(output_col, F.expr(rate_sql)).drop(
        "_passed", *neighbours
    )


def fit_sigmoid(labelled: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Fit an unregularized logistic regression of label on prediction for each group.

    Returns n, slope, intercept and log_loss. The last three are null if no finite optimum exists, i.e. if the
    two classes' predictions do not overlap. All groups are updated together: each Newton iteration is one scan
    that shuffles six sums per group.
    """
    points = labelled.select(
        F.struct(*groups).alias("group"), "is_accept", "prediction"
    )
    fits = reliable_checkpoint(_init_newton_state(points))
    finished_fits = []
    join_hint = "broadcast" if is_broadcastable(fits) else "merge"
    for _ in range(_MAX_NEWTON_PASSES):
        finished_fits.append(fits.filter("is_settled"))
        active_fits = fits.filter("NOT is_settled")
        if active_fits.isEmpty():
            return union_by_name(finished_fits).selectExpr(
                "group.*",
                "n",
                "guess.slope AS slope",
                "guess.level - guess.slope * centre AS intercept",
                "best.loss / n AS log_loss",
            )
        fits = reliable_checkpoint(
            _newton_step(
                skew_safe_join(points, active_fits.hint(join_hint), "group", "inner")
            )
        )
    raise ArithmeticError(
        f"A sigmoid calibration did not converge in {_MAX_NEWTON_PASSES} passes"
    )


def _pool_adjacent_violators(table: pa.Table) -> pa.Table:
    """Merge adjacent steps until their rates are strictly increasing.

    Vectorized passes pool whole runs of clear violators while that substantially reduces the step count. The
    few remaining steps are compared sequentially as exact fractions.
    """
    columns, n_before = [
        *map(np.asarray, table.select(_STEP_COLUMNS).sort_by("min_prediction").columns)
    ], np.inf
    while len(columns[0]) < 0.9 * n_before:
        lows, highs, sizes, accepts = columns
        rates, n_before = accepts / sizes, len(sizes)
        is_pure = (accepts == 0) | (accepts == sizes)
        should_merge = (rates[1:] < rates[:-1]) | (
            is_pure[1:] & is_pure[:-1] & (rates[1:] == rates[:-1])
        )
        starts = np.flatnonzero(np.append(True, ~should_merge))
        columns = [
            lows[starts],
            np.maximum.reduceat(highs, starts),
            *np.add.reduceat([sizes, accepts], starts, axis=1),
        ]

    steps = []
    for low, high, n, accepts in zip(
        *(column.tolist() for column in columns), strict=True
    ):
        while steps and steps[-1][3] * n >= accepts * steps[-1][2]:
            low, _, prev_n, prev_accepts = steps.pop()
            n, accepts = n + prev_n, accepts + prev_accepts
        steps.append((low, high, n, accepts))
    keys = table.drop_columns(list(_STEP_COLUMNS)).slice(0, len(steps))
    columns = [*keys.columns, *map(pa.array, zip(*steps, strict=True))]
    return pa.table(columns, names=[*keys.column_names, *_STEP_COLUMNS])


def _init_newton_state(points: DataFrame) -> DataFrame:
    """Initialize each group's solver state: the ``best`` coefficients and loss so far, and the next ``guess``.

    Predictions are centred on ``centre``, a point where the classes overlap, to keep the sums well conditioned.
    ``best`` starts as the intercept-only model, and the first Newton step is derived from the least-squares fit.
    """
    moments = points.groupBy("group").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(is_accept) AS share"),
        F.expr("avg(prediction) AS mean"),
        F.expr("coalesce(regr_slope(is_accept, prediction), 0) AS trend"),
        *(
            F.expr(
                f"{agg_name}(prediction) FILTER (WHERE is_accept = {label}) AS {agg_name}_{label}"
            )
            for agg_name in ("min", "max")
            for label in (0, 1)
        ),
    )
    return moments.selectExpr(
        "*",
        "coalesce(max_0 > min_1 AND max_1 > min_0, false) AS overlap",
        "greatest(min_0, min_1) / 2 + least(max_0, max_1) / 2 AS centre",
        "ln(share) - ln(1 - share) AS level",
        "try_divide(trend, share * (1 - share)) AS slope",
        "-n * (share * ln(share) + (1 - share) * ln(1 - share)) AS loss",
    ).selectExpr(
        "group",
        "n",
        "centre",
        "if(overlap, struct(0D AS slope, level, loss), NULL) AS best",
        "if(overlap, struct(slope, level + slope * (centre - mean) AS level), NULL) AS guess",
        "NOT overlap AS is_settled",
    )


def _newton_step(points: DataFrame) -> DataFrame:
    """Take a Newton step from each ``guess`` if its loss is no worse than ``best``; otherwise backtrack halfway."""
    terms = (
        points.selectExpr("*", "prediction - centre AS x", "2 * is_accept - 1 AS side")
        .selectExpr("*", "side * (guess.level + guess.slope * x) AS lead")
        .selectExpr("*", "exp(-abs(lead)) AS odds")
        .selectExpr(
            "*",
            "side * if(lead > 0, odds, 1) / (1 + odds) AS residual",
            "odds / ((1 + odds) * (1 + odds)) AS weight",
        )
    )
    sums = terms.groupBy("group", "n", "centre", "best", "guess").agg(
        F.expr("sum(log1p(odds) + greatest(-lead, 0)) AS loss"),
        F.expr("sum(residual) AS r"),
        F.expr("sum(residual * x) AS rx"),
        F.expr("sum(weight) AS w"),
        F.expr("sum(weight * x) AS wx"),
        F.expr("sum(weight * x * x) AS wxx"),
    )
    return (
        sums.selectExpr(
            "*",
            "try_divide(w * rx - wx * r, w * wxx - wx * wx) AS slope_step",
            "try_divide(wxx * r - wx * rx, w * wxx - wx * wx) AS level_step",
        )
        .selectExpr("*", "(slope_step * rx + level_step * r) / 2 AS gain")
        .selectExpr(
            "*",
            f"coalesce(loss <= best.loss * (1 + {_NEWTON_TOLERANCE}) AND gain - gain = 0, false) AS holds",
        )
        .selectExpr(
            "group",
            "n",
            "centre",
            "if(holds, struct(guess.slope, guess.level, loss), best) AS best",
            """if(holds, struct(guess.slope + slope_step AS slope, guess.level + level_step AS level),
                  struct((best.slope + guess.slope) / 2 AS slope, (best.level + guess.level) / 2 AS level)) AS guess""",
            f"holds AND gain <= {_NEWTON_TOLERANCE} * loss AS is_settled",
        )
    )
