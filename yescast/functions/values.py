"""Column expressions for validating and cleaning individual values."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Normalize NaN to null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Return a predicate that excludes NaN and infinities and can be pushed down to the Parquet scan."""
    return (value > -math.inf) & (value < math.inf)


def has_status(status: str) -> Column:
    """Return a predicate matching log rows with the given status, ignoring ASCII case and surrounding spaces."""
    return F.col("status").rlike(rf"(?i)\A *{re.escape(status)} *\z")
