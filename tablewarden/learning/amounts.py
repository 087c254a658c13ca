"""Robust regression of expected line item amounts on data that contains outliers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the grid cells that bin line items by log quantity and log unit cost. Twelve-digit
# decimals span fewer than 60 cells per axis, so there are at most a few thousand cells.
_CELL_WIDTH = 0.5

# Log values are quantized to integer multiples of this step so that sums are exact.
_QUANTIZATION_STEP = 0.002


@dataclass(frozen=True)
class AmountModel:
    """Models amount as quantity * unit cost * markup.

    The log markup is quadratic in log quantity and log unit cost, both of which are clipped to
    their training ranges.
    """

    weights: tuple[float, ...] = (0.0,) * 5
    quantity_range: tuple[float, float] = (0.0, 0.0)
    cost_range: tuple[float, float] = (0.0, 0.0)

    def expected(self, quantity: Column, unit_cost: Column) -> Column:
        def clipped_log(value: Column, bounds: tuple[float, float]) -> Column:
            return F.greatest(F.lit(bounds[0]), F.least(F.lit(bounds[1]), F.log(value)))

        terms = _polynomial_terms(
            clipped_log(quantity, self.quantity_range),
            clipped_log(unit_cost, self.cost_range),
        )
        markup = F.exp(sum(weight * term for weight, term in zip(self.weights, terms)))
        return markup * quantity * unit_cost


def fit_amount_model(
    df: DataFrame, amount: str, quantity: str, unit_cost: str
) -> AmountModel:
    """Fit the model to line items whose amount, quantity and unit cost are positive.

    Spark aggregates the line items to a median markup per grid cell, which is robust to outliers.
    The curve is then fitted to those medians, weighted by each cell's row count.
    """
    x, z = F.log(quantity), F.log(unit_cost)

    def quantize(value: Column) -> Column:
        return F.rint(value / _QUANTIZATION_STEP).cast("bigint")

    histogram = df.groupBy(
        F.floor(x / _CELL_WIDTH).alias("row"),
        F.floor(z / _CELL_WIDTH).alias("column"),
        quantize(F.log(amount) - x - z).alias("markup"),
    ).agg(
        F.count("*").alias("size"),
        F.sum(quantize(x)).alias("x"),
        F.sum(quantize(z)).alias("z"),
    )
    running_window = Window.partitionBy("row", "column").orderBy("markup")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_median = F.sum("size").over(running_window) * 2 >= F.sum("size").over(
        full_window
    )
    cells = (
        histogram.withColumn("past_half", reaches_median)
        .groupBy("row", "column")
        .agg(
            F.sum("size").alias("size"),
            (F.sum("x") / F.sum("size") * _QUANTIZATION_STEP).alias("x"),
            (F.sum("z") / F.sum("size") * _QUANTIZATION_STEP).alias("z"),
            (
                F.min(F.when(F.col("past_half"), F.col("markup"))) * _QUANTIZATION_STEP
            ).alias("markup"),
        )
        .select("size", "x", "z", "markup")
        .collect()
    )
    return (
        _fit_cells(*np.array(sorted(cells), dtype=float).T) if cells else AmountModel()
    )


def is_anomalous(amount: Column, expected: Column, factor: float) -> Column:
    return (amount > expected * factor) | (amount < expected / factor)


def _polynomial_terms(x, z) -> list:
    """Return the model's polynomial terms for either Spark columns or NumPy arrays."""
    return [x * 0 + 1, x, x * x, z, z * z]


def _fit_cells(
    counts: np.ndarray, x: np.ndarray, z: np.ndarray, markup: np.ndarray
) -> AmountModel:
    """Fit a least absolute deviations regression using iteratively reweighted least squares.

    A robust loss is needed because a cell with few rows may contain only outliers.
    """
    design = np.column_stack(_polynomial_terms(x, z))
    residual = np.ones_like(markup)
    for _ in range(30):
        scale = np.sqrt(counts / np.maximum(np.abs(residual), 5 * _QUANTIZATION_STEP))
        weights = np.linalg.lstsq(design * scale[:, None], markup * scale, rcond=1e-6)[
            0
        ]
        residual = markup - design @ weights
    x_range, z_range = (
        (
            (float(values.min()) - _CELL_WIDTH, float(values.max()) + _CELL_WIDTH)
            if np.ptp(values) > 2 * _CELL_WIDTH
            else (float(values.min()), float(values.max()))
        )
        for values in (x, z)
    )
    return AmountModel(tuple(weights.tolist()), x_range, z_range)
