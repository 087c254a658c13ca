"""Time-ordered window functions that scale to keys too large for one task.

A standard window sends all rows of a key to one task. Here, hot keys are split into one-minute
slices that are processed independently. Each slice gets two boundary rows that aggregate the
preceding and following slices. Only the slice aggregates, at most 527,040 per key and year, are
processed in a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.times import epoch_seconds
from tablewarden.operators.relational import union_all
from tablewarden.operators.skew import build_hot_key_predicate

_SLICE_SECONDS = 60


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding rows, or the following rows if `ahead` is set.

    Set `adjacent` only if the aggregate always equals the adjacent row's value (lag or lead).
    """

    value: Column
    aggregate: Callable[[Column], Column]
    ahead: bool = False
    adjacent: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys)
        if self.adjacent:
            offset_fn = F.lead if self.ahead else F.lag
            return offset_fn(value).over(window.orderBy(*order))
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order
        # and use an unbounded preceding frame instead.
        ordered_window = window.orderBy(*map(F.desc if self.ahead else F.asc, order))
        return self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def previous_row(*columns: str) -> RunningAggregate:
    """Select the previous row as a struct of `columns`, which must start with the sort columns."""
    return RunningAggregate(F.struct(*columns), F.max, adjacent=True)


def next_row(*columns: str) -> RunningAggregate:
    """Select the next row as a struct of `columns`, which must start with the sort columns."""
    return RunningAggregate(F.struct(*columns), F.min, ahead=True, adjacent=True)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding values. The result is null if there are none."""
    return RunningAggregate(value, F.sum)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add the named running aggregates per key. `order` must start with a non-null timestamp column."""
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumns(
            {
                name: spec.over(spec.value, keys, order)
                for name, spec in aggregates.items()
            }
        )

    slice_keys = [*keys, "_slice"]
    minute = F.floor(epoch_seconds(F.col(order[0])).cast("bigint") / _SLICE_SECONDS)
    sliced_df = df.withColumns(
        {"_slice": F.when(is_hot, minute).otherwise(0), "_side": F.lit(0)}
    )
    boundaries_df = (
        sliced_df.filter(is_hot)
        .groupBy(*slice_keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .withColumns(
            {
                name: spec.over(F.col(name), keys, ["_slice"])
                for name, spec in aggregates.items()
            }
        )
        .withColumn("_side", F.explode(F.lit([-1, 1])))
    )
    is_input_row = F.col("_side") == 0

    def aggregate_within_slice(name: str, spec: RunningAggregate) -> Column:
        value = F.when(is_input_row, spec.value).otherwise(F.col(name))
        return spec.over(value, slice_keys, ["_side", *order])

    return (
        union_all([sliced_df, boundaries_df])
        .withColumns(
            {
                name: aggregate_within_slice(name, spec)
                for name, spec in aggregates.items()
            }
        )
        .filter(is_input_row)
        .select(*df.columns, *aggregates)
    )
