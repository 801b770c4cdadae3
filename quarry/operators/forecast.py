"""Demand forecasts from sparse monthly counts."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is tried: how much of a month's weight the month before it keeps, and a factor on the
# weighted mean, since the value with the smallest absolute error lies below the mean of skewed counts.
KEPT_WEIGHTS = (0.5, 0.7, 0.8, 0.9, 0.95, 0.98)
SCALES = (0.8, 0.85, 0.9, 0.95, 1.0)
TRIAL_MONTHS = 6


def smoothed(units: Column, target: Column, first: Column, kept: float) -> Column:
    """Aggregate: weighted mean of ``units`` over all months from ``first`` to the one before ``target``.

    Months without a row count as 0 but still carry weight, so nothing is filled in for them.
    """
    weights = (1 - F.pow(F.lit(kept), target - first)) / (1 - kept)
    return F.sum(units * F.pow(F.lit(kept), target - 1 - F.col("month"))) / F.max(weights)


def monthly_forecast(units: DataFrame, key: str, target: int, trials: int = TRIAL_MONTHS) -> DataFrame:
    """Forecast ``units`` per ``key`` in month number ``target`` from the months before it.

    ``units`` has ``key``, ``month`` (consecutive whole numbers) and ``units``, at most one row per
    key and month. The forecast is an exponentially weighted mean of a key's earlier months times a
    factor. Both parameters are those that would have given the smallest total absolute error over
    the ``trials`` months before ``target``, each forecast from the months before it in turn. Rows
    of ``target`` and later are never read. Keys without an earlier row are absent: their forecast
    is 0. Columns: ``key``, ``units_forecast``.
    """
    past = units.where(F.col("month") < target)
    first, last = past.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return units.select(key, F.lit(0.0).alias("units_forecast")).limit(0)
    kept, scale = _best_parameters(past, key, first, target, trials)
    mean = smoothed(F.col("units"), F.lit(target), F.lit(first), kept)
    return past.groupBy(key).agg(F.greatest(F.lit(0.0), mean * scale).alias("units_forecast"))


def _best_parameters(past: DataFrame, key: str, first: int, target: int, trials: int) -> tuple[float, float]:
    """The pair with the smallest total absolute error; one row of sums comes to the driver."""
    start = max(first + 1, target - trials)
    if start >= target:
        return KEPT_WEIGHTS[-1], 1.0
    # Every row serves the trial months after its own, and its own month as the true value.
    trial = F.explode(F.sequence(F.greatest(F.col("month"), F.lit(start)), F.lit(target - 1))).alias("trial")
    earlier = F.col("month") < F.col("trial")
    before, true = F.when(earlier, F.col("units")).otherwise(0), F.when(~earlier, F.col("units")).otherwise(0)
    means = {kept: F.col(f"_mean{i}") for i, kept in enumerate(KEPT_WEIGHTS)}
    forecasts = past.select(key, "month", "units", trial).groupBy(key, "trial").agg(
        F.sum(true).alias("_true"),
        *(smoothed(before, F.col("trial"), F.lit(first), kept).alias(f"_mean{i}") for i, kept in enumerate(KEPT_WEIGHTS)))
    pairs = list(product(KEPT_WEIGHTS, SCALES))
    errors = forecasts.agg(*(F.sum(F.abs(F.col("_true") - means[kept] * scale)) for kept, scale in pairs)).first()
    return pairs[min(range(len(pairs)), key=lambda i: errors[i])]
