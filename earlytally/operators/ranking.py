"""Top-N selection and deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark applies the limit in each map task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a heavily skewed key shuffles
    only `limit` rows per task. Null is treated as a regular key value.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts first by `order`."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def get_superseding_rows(
    candidates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the first candidate per key, if its key is new or it sorts before the existing row."""
    incoming = candidates.select(*existing.columns, lit(True).alias("_is_new"))
    combined = incoming.unionByName(existing.withColumn("_is_new", lit(False)))
    return (
        first_per_key(combined, keys, [*order, "_is_new"])
        .filter("_is_new")
        .drop("_is_new")
    )
