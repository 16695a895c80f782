"""Helpers for moving small datasets between the driver and Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a table of bounded size. Raise rather than truncate if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} {description}, but there are more"
        )
    return rows


def literal_frame(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a DataFrame from a few literal rows, or an empty one if none are given.

    Unlike `createDataFrame`, this starts no Python worker, and the optimizer knows its size.
    """

    def to_struct(values: Sequence) -> Column:
        pairs = zip(values, schema, strict=True)
        return struct(
            *[lit(v).cast(field.dataType).alias(field.name) for v, field in pairs]
        )

    structs = [to_struct(values) for values in rows or [(None,) * len(schema)]]
    df = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    return df if rows else df.limit(0)
