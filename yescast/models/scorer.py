"""Score feature rows with a stored model and optional calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.functions.rates import sigmoid, assign_tier
from yescast.models.store import ModelStore
from yescast.models.trees import BoostedModel, with_scores
from yescast.operators.calibration import Knots, isotonic_knots, with_interpolation

ISOTONIC = "IsotonicRegression"
CALIBRATED_CLASSIFIER = "CalibratedClassifierCV"


@dataclass(frozen=True)
class Calibration:
    """Calibration settings. If ``path`` is unset, the calibration stored with the model is used.

    For ``IsotonicRegression``, the path holds fitted steps and ``candidate_id`` selects which model's to use. For
    ``CalibratedClassifierCV``, it is a model store containing the ensemble members.
    """

    method: str
    path: str | None = None
    candidate_id: int | None = None

    def __post_init__(self) -> None:
        validate_calibration_method(self.method)
        if self.method == ISOTONIC and self.path and self.candidate_id is None:
            raise ValueError("Stored isotonic steps need a candidate_id")


@dataclass(frozen=True)
class Scorer:
    """Scores feature rows with the calibrated ensemble ``members``, or else with ``model`` calibrated by ``knots``."""

    model: BoostedModel
    knots: Knots = ()
    members: Sequence[BoostedModel] = ()

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        store_path: str,
        calibration: Calibration | None = None,
    ) -> Scorer:
        """Load a store's serving model, uncalibrated unless ``calibration`` is given."""
        store = ModelStore(spark, store_path)
        (model,) = store.load(store.served())
        if calibration is None:
            return cls(model)
        if calibration.method == CALIBRATED_CLASSIFIER:
            store = ModelStore(spark, calibration.path) if calibration.path else store
            return cls(model, members=store.load(*store.calibrated_members()))
        if not calibration.path:
            return cls(model, knots=model.knots)
        steps = spark.read.parquet(calibration.path).filter(
            F.col("candidate_id") == calibration.candidate_id
        )
        if not (knots := isotonic_knots(steps)):
            raise LookupError(
                f"No calibration of candidate {calibration.candidate_id} in {calibration.path}"
            )
        return cls(model, knots=knots)

    def rate(
        self, features: DataFrame, passthrough_cols: Sequence[str] = ("channel_id",)
    ) -> DataFrame:
        """Score each feature row, returning ``passthrough_cols``, raw_rate, predicted_rate and segment."""
        if self.members:
            raw_rate, *scores = (
                F.col("_scores")[idx] for idx in range(1 + len(self.members))
            )
            rate_cols = raw_rate.alias("raw_rate"), calibrated_mean(
                self.members, scores
            ).alias("predicted_rate")
            scored_df = with_scores(
                features, [self.model, *self.members], "_scores"
            ).select(*passthrough_cols, *rate_cols)
        else:
            raw_rate = self.model.score(features).alias("raw_rate")
            scored_df = with_interpolation(
                features.select(*passthrough_cols, raw_rate),
                "predicted_rate",
                "raw_rate",
                self.knots,
            )
        return scored_df.withColumn("segment", assign_tier(F.col("predicted_rate")))


def validate_calibration_method(method: str) -> None:
    if method not in (ISOTONIC, CALIBRATED_CLASSIFIER):
        raise ValueError(
            f"Unknown calibration {method!r}; choose {ISOTONIC} or {CALIBRATED_CLASSIFIER}"
        )


def calibrated_mean(
    members: Sequence[BoostedModel], scores: Sequence[Column]
) -> Column:
    """Apply each ensemble member's sigmoid calibration to its score and return the mean."""
    pairs = zip(members, scores, strict=True)
    return sum(
        sigmoid(member.slope * score + member.intercept) for member, score in pairs
    ) / len(members)
