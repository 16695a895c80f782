"""Null-safe joins, in which null join keys match each other."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, equal_null, lit

# Maximum number of values to list in a filter. Above this, a min/max range is used instead.
_MAX_FILTER_VALUES = 500
# Spark pushes longer IN lists down to Parquet only as a min/max range.
_MAX_IN_LIST_SIZE = 10
# Usually enough rows to see all of a batch's key values, or to show there are too many to list.
_PROBE_ROWS = 4 * _MAX_FILTER_VALUES


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def filter_by_keys(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose key occurs in `batch`.

    The batch's values for the first key (string or numeric) are pushed down as a scan filter,
    so Parquet can skip pages in files sorted by that key. Stage the batch first: it is read
    more than once, and Spark uses its size to plan the join.
    """
    prefiltered = df.filter(_build_pushdown_filter(batch, keys[0]))
    return join_null_safe(prefiltered, batch.select(*keys), keys, "left_semi")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates`, plus the rows of `target` whose key is not in `updates`."""
    return join_null_safe(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def _build_pushdown_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate of bounded size that matches every value of `key` in the batch."""
    column = col(key)
    rows = batch.select(key).take(_PROBE_ROWS)
    if len(rows) == _PROBE_ROWS and len(set(rows)) <= _MAX_FILTER_VALUES:
        rows = batch.select(key).distinct().take(_MAX_FILTER_VALUES + 1)
    values = [value for (value,) in dict.fromkeys(rows)]
    if len(values) > _MAX_FILTER_VALUES:
        low, high, has_null = batch.agg(
            F.min(key), F.max(key), bool_or(column.isNull())
        ).first()
        predicates = [column.between(low, high)]
    else:
        has_null = None in values
        non_null = [value for value in values if value is not None]
        predicates = [
            column.isin(*chunk) for chunk in batched(non_null, _MAX_IN_LIST_SIZE)
        ]
    return reduce(or_, predicates, column.isNull() & lit(has_null))
