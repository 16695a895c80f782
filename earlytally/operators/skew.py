"""Detection and handling of data skew: heavy keys with too many rows for one task.

A shuffle sends all rows of a key to one task. These operators detect heavy keys first and use a
separate plan for those rows only. Both plans are exact, so the heavy-key threshold affects
performance but never results. Data without heavy keys uses only the standard plan.

Each operator reads its input more than once. Pass a table scan or a materialized DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from earlytally.operators.joins import join_null_safe
from earlytally.scratch import materialize

HEAVY_KEY_ROWS_SETTING = "spark.earlytally.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 20_000

# Bounds the data collected or broadcast for heavy keys. Any key beyond this limit is smaller
# than this many others, so the standard plan distributes it well enough.
MAX_HEAVY_KEYS = 2_000

# Expected number of sampled rows for a key exactly at the heavy-key threshold.
_SAMPLE_HITS = 40


@dataclass(frozen=True)
class HeavyKeys:
    """The heavy (skewed) values of a set of key columns, stored as 64-bit hashes."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HeavyKeys":
        """Detect heavy keys by sampling the key columns, as Spark does for range partitioning."""
        threshold = int(
            df.sparkSession.conf.get(
                HEAVY_KEY_ROWS_SETTING, str(DEFAULT_HEAVY_KEY_ROWS)
            )
        )
        min_hits = min(threshold, _SAMPLE_HITS)
        top_keys = (
            df.select(*keys)
            .sample(fraction=min_hits / threshold, seed=0)
            .groupBy(xxhash64(*keys).alias("hash"))
            .count()
            .filter(col("count") >= min_hits)
            .orderBy(desc("count"), "hash")
            .take(MAX_HEAVY_KEYS)
        )
        return cls(tuple(keys), tuple(row["hash"] for row in top_keys))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into light-key and heavy-key rows. The latter is None if no key is heavy."""
        if not self.hashes:
            return df, None
        is_heavy = xxhash64(*self.keys).isin(*self.hashes)
        return df.filter(~is_heavy), df.filter(is_heavy)

    def with_aggregates(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the given per-key aggregates to every row.

        Light keys use a window. Heavy keys are aggregated to one row each and joined back with
        a broadcast join, so their rows are not shuffled.
        """
        light, heavy = self.split(df)
        window = Window.partitionBy(*self.keys)
        light = light.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
        if heavy is None:
            return light
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        aggregated = heavy.groupBy(*self.keys).agg(*agg_exprs)
        return light.unionByName(
            join_null_safe(heavy, broadcast(aggregated), self.keys)
        )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that a join back to its source rows can split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so the hint forces that shuffle.
    """
    return aggregated.hint("rebalance")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the given per-group aggregates to every row, handling groups of any size."""
    return HeavyKeys.find(df, keys).with_aggregates(df, **aggregates)


def left_join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `left`, which has at most one row per key, to a possibly skewed `right`.

    Null keys never match. Adaptive query execution cannot split the right side of a left join,
    so the matching `left` rows (one per heavy key) are broadcast to avoid shuffling the heavy
    rows of `right`.
    """
    keys = list(keys)
    right = right.dropna(subset=keys)
    heavy_keys = HeavyKeys.find(right, keys)
    light_right, heavy_right = heavy_keys.split(right)
    light_left, heavy_left = heavy_keys.split(left)
    joined = light_left.join(light_right, keys, "left")
    if heavy_right is None:
        return joined
    heavy_left = materialize(heavy_left)
    matched = heavy_right.join(broadcast(heavy_left), keys)
    # An unmatched key can end up here through a hash collision with a heavy key.
    unmatched = heavy_left.join(heavy_right.select(*keys).distinct(), keys, "left_anti")
    return joined.unionByName(matched).unionByName(unmatched, allowMissingColumns=True)
