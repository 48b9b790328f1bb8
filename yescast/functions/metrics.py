"""Model evaluation in two steps: compute additive aggregates, then derive metrics from them.

The aggregates can be summed across any partitioning of the rows, so batch aggregation, streaming and model
validation share one definition of each metric.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from yescast.functions.rates import DECISION_THRESHOLD
from yescast.schema import CLASSIFIER

# Log loss clips probabilities to [PROBABILITY_CLIP, 1 - PROBABILITY_CLIP].
PROBABILITY_CLIP = 1e-15


def confusion_aggregates(
    accepts: str = "is_accept", declines: str = "(1 - is_accept)"
) -> list[Column]:
    """Return confusion counts and loss sums over ``prediction``, weighted by each row's accept and decline counts."""

    def weighted_sum_expr(if_accepted: str, if_declined: str) -> str:
        return (
            f"sum(if({accepts} > 0, {accepts} * {if_accepted}, 0)"
            f" + if({declines} > 0, {declines} * {if_declined}, 0))"
        )

    def log_loss_expr(probability: str) -> str:
        return f"-ln(least(greatest({probability}, {PROBABILITY_CLIP}D), 1 - {PROBABILITY_CLIP}D))"

    agg_exprs = {
        "n": f"sum({accepts} + {declines})",
        "n_accepts": f"sum({accepts})",
        "tp": f"sum(if(prediction > {DECISION_THRESHOLD}, {accepts}, 0))",
        "fp": f"sum(if(prediction > {DECISION_THRESHOLD}, {declines}, 0))",
        "n_inexact": weighted_sum_expr("int(prediction != 1)", "int(prediction != 0)"),
        "squared_error": weighted_sum_expr(
            "(1 - prediction) * (1 - prediction)", "prediction * prediction"
        ),
        "surprise": weighted_sum_expr(
            log_loss_expr("prediction"), log_loss_expr("1 - prediction")
        ),
    }
    return [F.expr(f"{expression} AS {name}") for name, expression in agg_exprs.items()]


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _f_beta(beta: float) -> str:
    return _safe_divide(f"{1 + beta**2}D * tp", f"{beta**2}D * n_accepts + tp + fp")


# Average precision over probabilities also requires the ``precision_sum`` aggregate: the sum of the precision at
# each accepted row's score. Hard labels have only two thresholds, so the confusion counts are sufficient for them.
_METRIC_EXPRESSIONS = {
    "fn": "n_accepts - tp",
    "tn": "n - n_accepts - fp",
    "precision": _safe_divide("tp", "tp + fp"),
    "recall": _safe_divide("tp", "n_accepts"),
    "f_half": _f_beta(0.5),
    "f_one": _f_beta(1.0),
    "f_beta": _f_beta(2.0),
    "average_precision": _safe_divide("precision_sum", "n_accepts"),
    "label_average_precision": (
        f"{_safe_divide('tp', 'n_accepts')} * {_safe_divide('tp', 'tp + fp')} + {_safe_divide('n_accepts - tp', 'n')}"
    ),
    "rmse": "sqrt(try_divide(squared_error, n))",
    "r2": (
        "CASE WHEN n = 0 THEN NULL WHEN n_accepts IN (0, n) THEN double(n_inexact = 0) "
        "ELSE 1 - squared_error / (double(n_accepts) * (n - n_accepts) / n) END"
    ),
    "log_loss": "try_divide(surprise, n)",
}
METRIC_NAMES = tuple(_METRIC_EXPRESSIONS)


def metric_columns(*names: str) -> list[Column]:
    """Return columns that derive the named metrics from the aggregates.

    ``f_beta`` uses beta = 2. Count ratios with a zero denominator evaluate to 0.
    """
    return [F.expr(f"{_METRIC_EXPRESSIONS[name]} AS `{name}`") for name in names]


@dataclass(frozen=True)
class Objective:
    """A hyperparameter tuning objective and its evaluation metric."""

    name: str
    metric: str
    minimize: bool = False

    @property
    def direction(self) -> str:
        return "minimize" if self.minimize else "maximize"

    def gain(self, score: float) -> float:
        """Return the score, negated for minimized objectives so that higher is always better."""
        return -score if self.minimize else score


RANKING_OBJECTIVE = Objective("average_precision_score", "average_precision")

# Classifiers are evaluated on hard labels. 'recall_score' maps to F2 and 'precision_score' to F0.5.
CLASSIFIER_OBJECTIVES = (
    Objective("average_precision_score", "label_average_precision"),
    Objective("f1_score", "f_one"),
    Objective("recall_score", "f_beta"),
    Objective("precision_score", "f_half"),
)
# Regressors are evaluated on predicted rates. 'mean_squared_error' is reported as RMSE.
REGRESSOR_OBJECTIVES = (
    RANKING_OBJECTIVE,
    Objective("log_loss", "log_loss", minimize=True),
    Objective("mean_squared_error", "rmse", minimize=True),
)
MINIMIZED_OBJECTIVES = tuple(
    objective.name for objective in REGRESSOR_OBJECTIVES if objective.minimize
)


def find_objective(model_type: str, name: str) -> Objective:
    """Look up an objective by model type and name. Any type other than CLASSIFIER is treated as a regressor."""
    objectives = (
        CLASSIFIER_OBJECTIVES if model_type == CLASSIFIER else REGRESSOR_OBJECTIVES
    )
    by_name = {objective.name: objective for objective in objectives}
    if name not in by_name:
        raise ValueError(
            f"Unknown objective {name!r} for a {model_type}; choose from {', '.join(by_name)}"
        )
    return by_name[name]
