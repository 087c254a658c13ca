"""Learn a check's bounds from its historical passing values."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.outcomes import is_finite
from tablewarden.functions.times import timestamp_literal
from tablewarden.model import OK
from tablewarden.operators.history import OUTCOME, TESTCASE, TIME, VALUE

# Values more than this many interdecile ranges beyond the outer deciles are outliers.
OUTLIER_FENCE_FACTOR = 1.5

# Histogram bins per doubling of the value. The full range of doubles needs under 70,000 bins.
_BINS_PER_OCTAVE = 16


def learn_bounds(
    history_df: DataFrame, cutoff_date: date, min_values: int
) -> DataFrame:
    """Return each testcase's range of passing values before `cutoff_date`, excluding outliers.

    Passing values were truncated by the previous bounds, so their range is already a tight fit:
    given n values, a new one falls outside it with probability 2 / (n + 1). The outlier fences stop
    a value that passed under overly loose bounds from widening the range permanently.

    Deciles are estimated from a logarithmic histogram. Unlike a sketch it doesn't depend on row
    order, and unlike an exact percentile its size is bounded regardless of how often a check ran.
    """
    value = F.col(VALUE)
    training_df = history_df.filter(
        (F.col(OUTCOME) == OK)
        & (F.col(TIME) < timestamp_literal(cutoff_date))
        & is_finite(value)
    )
    histogram_df = training_df.groupBy(
        TESTCASE, F.signum(value), F.floor(F.log2(F.abs(value)) * _BINS_PER_OCTAVE)
    ).agg(
        F.count("*").alias("size"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
    )
    cumulative_window = Window.partitionBy(TESTCASE).orderBy("least")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_fraction = F.sum("size").over(cumulative_window) / F.sum("size").over(
        full_window
    )

    def estimate_quantile(probability: float, edge_column: str) -> Column:
        return F.min(F.when(F.col("reached") >= probability, F.col(edge_column)))

    p10 = estimate_quantile(0.1, "least")
    p90 = estimate_quantile(0.9, "most")
    margin = (p90 - p10) * OUTLIER_FENCE_FACTOR
    return (
        histogram_df.withColumn("reached", cumulative_fraction)
        .groupBy(TESTCASE)
        .agg(
            F.sum("size").alias("train_count"),
            F.greatest(F.min("least"), p10 - margin).alias("low"),
            F.least(F.max("most"), p90 + margin).alias("high"),
        )
        .filter(F.col("train_count") >= min_values)
    )
