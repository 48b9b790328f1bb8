"""Convert model margins to acceptance rates, and rates to labels and tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Upper bounds are inclusive, so a rate on a boundary falls into the tier with lower rates.
TIER_UPPER_BOUNDS = {"Tier_4": 0.25, "Tier_3": 0.5, "Tier_2": 0.75, "Tier_1": 1.0}


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def predict_label(rate: Column) -> Column:
    """Return 1 if acceptance is predicted, otherwise 0."""
    return (rate > DECISION_THRESHOLD).cast("int")


def assign_tier(rate: Column) -> Column:
    """Return the tier for a rate, or null if the rate is missing or outside [0, 1]."""
    tier = F.when(rate < 0, None)
    for name, upper_bound in TIER_UPPER_BOUNDS.items():
        tier = tier.when(rate <= upper_bound, name)
    return tier
