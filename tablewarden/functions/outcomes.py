"""Expressions for computing metrics from counts and evaluating check outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.model import KO, NOT_EVALUATED, OK, OUTCOMES


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_divide(numerator * 100.0, denominator)


def evaluate_bounds(
    value: Column, low: Column | float = 0.0, high: Column | float = 0.0
) -> Column:
    """Return OK within the inclusive bounds, KO outside them, or NOT_EVALUATED for null."""
    return (
        F.when(value.isNull(), NOT_EVALUATED)
        .when(value.between(low, high), OK)
        .otherwise(KO)
    )


def outcome_rank(outcome: Column | str) -> Column:
    """Rank an outcome by severity, starting at 1 for the best."""
    return F.find_in_set(outcome, F.lit(",".join(OUTCOMES)))


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN. Spark orders NaN above every other number."""
    return F.abs(value) < float("inf")
