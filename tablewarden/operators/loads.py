"""Load volume and freshness metrics, for problems that row-level checks cannot detect."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_literal, seconds_between

# Number of preceding weeks in the same-weekday baseline.
_BASELINE_WEEKS = 4


def compute_daily_volumes(
    df: DataFrame,
    load_time_col: str,
    today: date,
    low_factor: float = 0.75,
    high_factor: float = 1.5,
) -> DataFrame:
    """Return one row per day from the first load through yesterday, including days with no load.

    `expected_rows` is the median row count for the same weekday over the previous four weeks.
    `volume` is unknown until four weeks of history exist, then missed, low, high or normal based on
    the given factors. `age_hours` is the age of the latest load at the end of the day. Only daily
    aggregates are shuffled.
    """
    daily_loads_df = (
        df.filter(F.col(load_time_col) < timestamp_literal(today))
        .groupBy(F.to_date(load_time_col).alias("day"))
        .agg(F.count("*").alias("rows"), F.max(load_time_col).alias("latest"))
    )
    next_load_date = F.coalesce(F.lead("day").over(Window.orderBy("day")), F.lit(today))
    calendar_df = (
        daily_loads_df.withColumn("until", F.date_sub(next_load_date, 1))
        .withColumn("load_date", F.explode(F.sequence("day", "until")))
        .withColumn("row_count", F.expr("if(load_date = day, rows, 0)"))
    )
    date_window = Window.orderBy("load_date")
    prior_counts = [
        F.lag("row_count", 7 * week).over(date_window)
        for week in range(1, _BASELINE_WEEKS + 1)
    ]
    median = (
        sum(prior_counts) - F.least(*prior_counts) - F.greatest(*prior_counts)
    ) / (_BASELINE_WEEKS - 2)
    row_count = F.col("row_count")
    expected_rows = F.col("expected_rows")
    volume_status = (
        F.when(expected_rows.isNull(), "unknown")
        .when((row_count == 0) & (expected_rows > 0), "missed")
        .when(row_count < low_factor * expected_rows, "low")
        .when(row_count > high_factor * expected_rows, "high")
        .otherwise("normal")
    )
    age_seconds = seconds_between(
        F.col("latest"), F.date_add("load_date", 1).cast("timestamp_ntz")
    )
    return calendar_df.withColumn("expected_rows", median).select(
        "load_date",
        row_count,
        expected_rows,
        volume_status.alias("volume"),
        (age_seconds.cast("double") / 3600).alias("age_hours"),
    )
