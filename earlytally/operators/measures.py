"""Additive measures: single-pass conditional counts, rollups and running totals."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def weighted_counts(
    conditions: Mapping[str, str], weight: str = "weight"
) -> list[Column]:
    """Build one aggregate per named SQL condition: the total weight of matching rows, or 0."""
    return [
        expr(f"coalesce(sum(CASE WHEN {condition} THEN {weight} END), 0) AS {name}")
        for name, condition in conditions.items()
    ]


def sum_columns(counts: Iterable[str]) -> list[Column]:
    """Build a sum for each count column, keeping its name and defaulting to 0 for empty input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts]


def roll_up(rows: DataFrame, keys: Sequence[str], counts: Iterable[str]) -> DataFrame:
    """Sum the count columns per key. With no keys, the result has exactly one row."""
    return rows.groupBy(*keys).agg(*sum_columns(counts))


def with_running_totals(
    daily_df: DataFrame, keys: Sequence[str], day_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals to a time series with one row per key and day.

    `totals` maps output column names to source column names. Each window is bounded by the
    number of days, regardless of how many rows were counted.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(day_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_df.withColumns(
        {name: F.sum(source).over(window) for name, source in totals.items()}
    )
