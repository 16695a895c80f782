"""Skew-tolerant ordered window functions."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from earlytally.operators.joins import join_null_safe
from earlytally.operators.skew import HeavyKeys
from earlytally.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows that support chained running sums and lag/lead lookups.

    Non-skewed groups use regular windows. Heavy groups are range-partitioned into consecutive
    blocks. Each function then runs twice: over the rows within each block, and over one
    summary row per block, which carries state across block boundaries.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    light: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Group a materialized `df` by `keys`. `order` must have no ties within a group."""
        light, heavy = HeavyKeys.find(df, keys).split(df)
        if heavy is None:
            return cls(keys, order, light, None)
        # Range boundaries vary between evaluations, so materialize the partitioning once.
        blocks = materialize(
            heavy.repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {"_block": spark_partition_id(), "_at": monotonically_increasing_id()}
            )
        )
        # Use one task per block; hash partitioning could put several blocks in one partition.
        blocks = blocks.repartitionById(blocks.rdd.getNumPartitions(), "_block")
        return cls(keys, order, light, blocks)

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum of a non-null `value` in each group, including the current row."""
        frame = (Window.unboundedPreceding, Window.currentRow)
        return self._scan(
            name,
            value,
            over_rows=lambda window: F.sum("_value").over(window.rowsBetween(*frame)),
            summary=F.sum("_value"),
            over_blocks=lambda running_sum: running_sum - col("_value"),
            combine=operator.add,
        )

    def with_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of `value` over the whole group."""
        frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return self._scan(
            name,
            value,
            over_rows=lambda window: F.sum("_value").over(window.rowsBetween(*frame)),
            summary=F.sum("_value"),
            combine=lambda _, group_total: group_total,
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's `value`, which must be non-null. A group's first row gets null."""
        return self._scan(
            name,
            value,
            over_rows=lag("_value").over,
            summary=max_by("_value", "_at"),
            combine=coalesce,
        )

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the group's next non-null `value` after the current row, or null if there is none."""
        return self._scan(
            name,
            value,
            over_rows=expr("lead(_value) IGNORE NULLS").over,
            summary=min_by("_value", when(isnotnull("_value"), col("_at"))),
            combine=coalesce,
        )

    def rows(self) -> DataFrame:
        """Return all rows with the added columns, in no particular order."""
        if self.blocks is None:
            return self.light
        return self.light.unionByName(self.blocks.drop("_block", "_at"))

    def _scan(
        self,
        name: str,
        value: Column,
        *,
        over_rows: Callable[[WindowSpec], Column],
        summary: Column,
        combine: Callable[[Column, Column], Column],
        over_blocks: Callable[[Column], Column] = lambda result: result,
    ) -> "OrderedGroups":
        """Add a window function of `value`, which is exposed to the callbacks as `_value`.

        `summary` aggregates each block to one value. `over_blocks` converts the window result
        over those summaries into each block's carry-in value, and `combine` merges that value
        into the block's rows.
        """

        def apply_window(df: DataFrame, window: WindowSpec) -> DataFrame:
            value_df = df.withColumn("_value", value)
            return value_df.withColumn(name, over_rows(window)).drop("_value")

        group_window = Window.partitionBy(*self.keys)
        light = apply_window(self.light, group_window.orderBy(*self.order))
        if self.blocks is None:
            return replace(self, light=light)

        block_keys = [*self.keys, "_block"]
        # At most one row per shuffle partition plus one per heavy key.
        carry_df = materialize(
            self.blocks.withColumn("_value", value)
            .groupBy(*block_keys)
            .agg(summary.alias("_value"))
            .select(
                *block_keys,
                over_blocks(over_rows(group_window.orderBy("_block"))).alias(
                    "_carried"
                ),
            )
        )
        partial_df = apply_window(
            self.blocks, Window.partitionBy(*block_keys).orderBy("_at")
        )
        blocks = (
            join_null_safe(partial_df, broadcast(carry_df), block_keys)
            .withColumn(name, combine(col(name), col("_carried")))
            .drop("_carried")
        )
        return replace(self, light=light, blocks=blocks)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add 1-based row numbers per group of a materialized `df`, splitting heavy groups across tasks."""
    return OrderedGroups.of(df, keys, order).with_running_sum(name, lit(1)).rows()
