"""Morning snapshots of the ballot list. A snapshot is complete only once it has a manifest."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)


class Snapshot(NamedTuple):
    """A complete snapshot of the ballot list."""

    id: int
    taken_at: datetime


def get_latest_snapshots(manifests: DataFrame, count: int) -> list[Snapshot]:
    """Return the latest `count` distinct snapshots that have a manifest, oldest first."""
    latest_rows = (
        _deduplicate_manifests(manifests).orderBy(desc("snapshot_id")).take(count)
    )
    return [Snapshot(*row) for row in reversed(latest_rows)]


def filter_by_snapshots(df: DataFrame, snapshots: Iterable[Snapshot]) -> DataFrame:
    """Return the rows of a few snapshots. The ids are literals, so the scan prunes the rest."""
    return df.filter(col("snapshot_id").isin([snapshot.id for snapshot in snapshots]))


def build_snapshot_series(manifests: DataFrame) -> DataFrame:
    """List the complete snapshots with `taken_at`, `previous_id`, `previous_taken_at` and `next_id`.

    The window is unpartitioned, but it processes only one row per snapshot.
    """
    window = Window.orderBy("snapshot_id")
    return _deduplicate_manifests(manifests).withColumns(
        {
            "previous_id": lag("snapshot_id").over(window),
            "previous_taken_at": lag("taken_at").over(window),
            "next_id": lead("snapshot_id").over(window),
        }
    )


def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Return the rows whose snapshot is in `series`."""
    return df.join(series, "snapshot_id", "left_semi")


def with_previous_value(
    df: DataFrame, keys: Sequence[str], value: Column, series: DataFrame
) -> DataFrame:
    """Return each key's value per snapshot as `new`, and its previous snapshot's value as `old`.

    `df` must have at most one row per key and snapshot, which bounds the window size. `old` or
    `new` is null where the key is absent, so a removed key gets an extra row in the next snapshot.
    """
    window = Window.partitionBy(*keys).orderBy("snapshot_id")
    snapshot_id = col("snapshot_id")
    next_id = col("next_id")
    new_value = col("new")
    old_value = when(
        lag(next_id).over(window) == snapshot_id, lag(new_value).over(window)
    )
    is_absent_in_next = ~lead(snapshot_id).over(window).eqNullSafe(next_id)
    transitions = array(
        struct(snapshot_id, "old", new_value),
        when(
            col("vanishes"),
            struct(
                next_id.alias("snapshot_id"),
                new_value.alias("old"),
                lit(None).alias("new"),
            ),
        ),
    )
    return (
        df.select(*keys, snapshot_id, value.alias("new"))
        .join(series.select(snapshot_id, next_id), "snapshot_id")
        .withColumns({"old": old_value, "vanishes": is_absent_in_next})
        .select(*keys, inline(array_compact(transitions)))
    )


def _deduplicate_manifests(manifests: DataFrame) -> DataFrame:
    return manifests.groupBy("snapshot_id").agg(F.min("taken_at").alias("taken_at"))
