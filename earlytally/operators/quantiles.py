"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from earlytally.operators.ordered import OrderedGroups


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's size as `count`, plus one column per named integer percentile.

    `histogram` is a materialized ``groupBy(*keys, value_col).count()``. Uses the nearest-rank
    method: percentile p of n values is the value at 1-based rank ceil(p * n / 100), with no
    interpolation. Spark's built-in exact percentile would hold each group's values in a single
    task's memory.
    """
    cumulative_df = (
        OrderedGroups.of(histogram, keys, [value_col])
        .with_running_sum("reached", col("count"))
        .with_total("total", col("count"))
        .rows()
    )
    percentile_exprs = [
        F.min(
            when(col("reached") * 100 >= col("total") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *percentile_exprs
    )
