"""Filling missing values with global statistics.

The statistics come from one aggregation whose single result row is brought
to the driver (two numbers) and applied as literals, so filling is a plain
projection evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.columns import cast_float


def price_statistics(df: DataFrame, column: str = "price",
                     relative_error: float = 0.01) -> tuple[float | None, float | None]:
    """Mean and approximate median of the float-narrowed, non-null values.

    NaN is left out of the median; the median is an observed value whose
    rank is within ``relative_error * n`` of the middle.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    x = cast_float(column).cast("double")
    row = df.agg(
        F.avg(x).alias("mean"),
        F.percentile_approx(F.when(~F.isnan(x), x), 0.5, accuracy).alias("median"),
    ).first()
    return row["mean"], row["median"]


def price_mean(df: DataFrame, column: str = "price") -> float | None:
    """Mean of the float-narrowed, non-null values (one aggregation)."""
    return df.agg(F.avg(cast_float(column).cast("double"))).first()[0]


def impute_value(column: Column, value: float | None) -> Column:
    """``column`` with nulls replaced by ``value`` (left null if ``value``
    is None)."""
    return F.coalesce(column, F.lit(value).cast("double"))
