"""Reconciliation of the replayed change log with the ballot list snapshots.

Three ballot lists are compared per snapshot: the snapshot itself (`copied`), and the log replayed
up to the snapshot by arrival time (`known`) and by event time (`actual`). Instead of being
replicated per list and snapshot, each row has one bitmask column per list, marking the snapshots
at which it belongs to that list. A series too long for one bitmask is split into blocks.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
)

from earlytally.functions.ballots import resolution_order
from earlytally.functions.changes import latest_first
from earlytally.operators.ranking import first_per_key
from earlytally.operators.skew import HeavyKeys
from earlytally.plans.ballots import VOTER_ELECTION_KEY, filter_live_records
from earlytally.plans.changes import drop_deleted
from earlytally.plans.snapshots import build_snapshot_series
from earlytally.schemas import BALLOTS_SCHEMA
from earlytally.scratch import stage
from earlytally.sources.folder import read_tables

_TIME_COLUMNS = {"known": "arrived_at", "actual": "changed_at"}
_BITMASK_COLUMNS = ["copied", *_TIME_COLUMNS]
_VOTER_BLOCK_KEYS = [*VOTER_ELECTION_KEY, "block"]
# The number of bits in a long, excluding the sign bit.
_SNAPSHOTS_PER_BLOCK = 63


def reconcile_log_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voter matches and mismatches, by cause, between the log and each complete snapshot.

    A mismatch explained by late-arriving changes is 'in_transit'. All others are drift.
    """
    table_names = ("ballot_changes", "ballot_snapshots", "snapshot_manifests")
    return compare_with_snapshots(*read_tables(spark, data_dir, *table_names))


def compare_with_snapshots(
    changes: DataFrame, snapshots: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Compute the `voter_count` per snapshot, election, locality and `finding`.

    The snapshot rows are shuffled once. The log is shuffled by record and then by voter, once
    for every 63 snapshots.
    """
    series = stage(_assign_snapshot_bits(build_snapshot_series(manifests)))
    snapshot_rows = snapshots.join(series, "snapshot_id").selectExpr(
        *BALLOTS_SCHEMA.names, "block", "bit AS copied"
    )
    ballots = snapshot_rows.unionByName(
        _replay_changes(changes, series), allowMissingColumns=True
    )
    voter_keys = snapshots.select(*VOTER_ELECTION_KEY).union(
        changes.select(*VOTER_ELECTION_KEY)
    )
    deduplicated = _resolve_records(
        ballots.fillna(0, _BITMASK_COLUMNS),
        HeavyKeys.find(voter_keys, VOTER_ELECTION_KEY),
    )

    group_keys = ["election_name", "locality_name", "finding"]
    return (
        _classify_drift(deduplicated)
        .groupBy(*group_keys, "block", "snapshots")
        .count()
        .join(series, "block")
        .filter("(snapshots & bit) != 0")
        .groupBy("snapshot_id", *group_keys)
        .agg(F.sum("count").alias("voter_count"))
    )


def _assign_snapshot_bits(series: DataFrame) -> DataFrame:
    """Assign each snapshot a `block` and a `bit` within it. Later snapshots get the lower bits."""
    position = (
        row_number().over(Window.orderBy(desc_nulls_last("taken_at"), "snapshot_id"))
        - 1
    )
    return series.withColumn("place", position).selectExpr(
        "snapshot_id",
        "taken_at",
        f"place DIV {_SNAPSHOTS_PER_BLOCK} AS block",
        f"shiftleft(1L, place % {_SNAPSHOTS_PER_BLOCK}) AS bit",
    )


def _replay_changes(changes: DataFrame, series: DataFrame) -> DataFrame:
    """Return record versions with `known` and `actual` bitmasks marking when each was current."""
    blocks = series.groupBy("block").agg(
        collect_list("taken_at").alias("times"), F.max("taken_at").alias("last_time")
    )
    # The snapshots taken at or after a given time occupy the lowest bits of their block.
    visibility_masks = {
        name: expr(
            f"~shiftleft(-1L, size(filter(times, taken_at -> {time_col} <= taken_at)))"
        )
        for name, time_col in _TIME_COLUMNS.items()
    }
    visible_changes = changes.join(
        blocks, least(*_TIME_COLUMNS.values()) <= col("last_time")
    )
    visible_changes = visible_changes.withColumns(visibility_masks).drop(
        "times", "last_time"
    )
    candidates = _prune_skewed_keys(
        visible_changes,
        HeavyKeys.find(changes, ["record_id"]),
        latest_first(),
        _TIME_COLUMNS,
    )
    latest = _mask_superseded_rows(
        candidates, ["record_id", "block"], latest_first(), _TIME_COLUMNS
    )
    return drop_deleted(latest).select(*BALLOTS_SCHEMA.names, "block", *_TIME_COLUMNS)


def _resolve_records(ballots: DataFrame, skewed_voters: HeavyKeys) -> DataFrame:
    """Deduplicate by voter, setting each record's bits only for the snapshots where it is kept."""
    candidates = (
        _prune_skewed_keys(
            filter_live_records(ballots),
            skewed_voters,
            resolution_order(),
            _BITMASK_COLUMNS,
        )
        # One shuffle serves both the aggregation of identical records and the per-voter windows.
        .repartition(*_VOTER_BLOCK_KEYS)
        .groupBy(*BALLOTS_SCHEMA.names, "block")
        .agg(*[bit_or(name).alias(name) for name in _BITMASK_COLUMNS])
    )
    return _mask_superseded_rows(
        candidates, _VOTER_BLOCK_KEYS, resolution_order(), _BITMASK_COLUMNS
    )


def _prune_skewed_keys(
    df: DataFrame,
    skewed_keys: HeavyKeys,
    order_by: Sequence[Column],
    mask_cols: Iterable[str],
) -> DataFrame:
    """Keep only the first row per skewed key, block and bitmasks, as no other can rank first.

    The rows left for such a key are bounded by the number of snapshots, however many it had.
    """
    non_skewed, skewed = skewed_keys.split(df)
    if skewed is None:
        return non_skewed
    return non_skewed.unionByName(
        first_per_key(skewed, [*skewed_keys.keys, "block", *mask_cols], order_by)
    )


def _mask_superseded_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    mask_cols: Iterable[str],
) -> DataFrame:
    """Clear the bits set by preceding rows with the same key, and drop rows with no bits left."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_masks = {
        name: coalesce(bit_or(name).over(preceding), lit(0)) for name in mask_cols
    }
    masked = df.withColumns(
        {name: _clear_bits(col(name), bits) for name, bits in preceding_masks.items()}
    )
    return masked.filter(greatest(*preceding_masks) > 0)


def _classify_drift(deduplicated: DataFrame) -> DataFrame:
    """Return a `snapshots` bitmask per record and `finding`, counting a voter once per snapshot."""
    voter_window = Window.partitionBy(*_VOTER_BLOCK_KEYS)
    copied, known, actual = map(col, _BITMASK_COLUMNS)
    in_snapshot = col("in_snapshot")
    in_log = col("in_log")
    snapshot_only = _clear_bits(copied, known)
    log_only = _clear_bits(known, in_snapshot)
    findings = {
        "agrees": copied.bitwiseAND(known),
        "in_transit": snapshot_only.bitwiseAND(actual).bitwiseOR(
            _clear_bits(log_only, in_log)
        ),
        "missing_from_log": _clear_bits(snapshot_only, in_log),
        "missing_from_snapshot": log_only.bitwiseAND(in_log),
        "differs": _clear_bits(snapshot_only, actual).bitwiseAND(in_log),
    }
    finding_structs = [
        struct(lit(finding).alias("finding"), bits.alias("snapshots"))
        for finding, bits in findings.items()
    ]
    return (
        deduplicated.withColumns(
            {
                "in_snapshot": bit_or(copied).over(voter_window),
                "in_log": bit_or(actual).over(voter_window),
            }
        )
        .select(
            "election_name", "locality_name", "block", inline(array(*finding_structs))
        )
        .filter("snapshots != 0")
    )


def _clear_bits(bits: Column, mask: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(mask))
