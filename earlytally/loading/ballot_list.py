"""Maintain the stored ballot list from snapshots or from the change log."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from earlytally.functions.ballots import has_election_name
from earlytally.functions.changes import latest_first
from earlytally.functions.dates import timestamp_ntz_literal
from earlytally.operators.ranking import get_superseding_rows
from earlytally.plans.changes import drop_deleted
from earlytally.plans.snapshots import get_latest_snapshots, filter_by_snapshots
from earlytally.schemas import BALLOT_CHANGES_SCHEMA, BALLOTS_SCHEMA
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import read_table, read_tables
from earlytally.storage.tables import KeyedTable, PartitionedTable

DEFAULT_BATCH_ENDS = (datetime(2026, 4, 1),)


def replace_elections_from_snapshot(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the latest complete snapshot into the stored ballot list and return the result.

    The election partitions covered by the snapshot are overwritten atomically; other partitions
    are left untouched. On the first run, the list is initialized from the ballots table.
    """
    path = resolve_output_dir(spark, out_dir, "ballot-list")
    table = PartitionedTable(spark, path, BALLOTS_SCHEMA, stored_by="election_name")
    if not table.exists():
        table.replace(read_table(spark, data_dir, "ballots"))
    snapshots_df, manifests_df = read_tables(
        spark, data_dir, "ballot_snapshots", "snapshot_manifests"
    )
    latest_snapshots = get_latest_snapshots(manifests_df, 1)
    if latest_snapshots:
        table.append(
            filter_by_snapshots(snapshots_df, latest_snapshots).filter(
                has_election_name()
            )
        )
    return table.read()


def merge_ballot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batch_ends: Sequence[datetime] = DEFAULT_BATCH_ENDS,
) -> DataFrame:
    """Merge the change log into a stored copy of the ballot list and return the result.

    The log is split into batches by arrival time, and a restart skips committed batches.
    The last batch may still receive changes, so it is merged again on every run.
    """
    changes_df = read_table(spark, data_dir, "ballot_changes")
    table = open_ballot_records(
        spark, resolve_output_dir(spark, out_dir, "ballot-records")
    )
    (last_arrival,) = changes_df.agg(F.max("arrived_at")).first()
    closed_batch_ends = sorted(
        end for end in batch_ends if last_arrival is not None and end <= last_arrival
    )
    for start, end in pairwise([None, *closed_batch_ends, None]):
        # Batch ids come from the end time, so they stay stable if a later run splits differently.
        batch_id = None if end is None else int(f"{end:%Y%m%d%H%M%S%f}")
        if not table.has_batch(batch_id):
            table.append(
                get_newer_changes(table, _filter_by_arrival(changes_df, start, end)),
                batch_id,
            )
    return drop_deleted(table.read()).select(
        "record_id", "change_id", *BALLOTS_SCHEMA.names
    )


def open_ballot_records(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds the latest change for each ballot record.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore a record.
    """
    return KeyedTable(spark, path, BALLOT_CHANGES_SCHEMA, ["record_id"])


def get_newer_changes(table: KeyedTable, changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each record, if it is newer than the stored one."""
    return get_superseding_rows(
        changes_df, table.rows_for(changes_df), table.keys, latest_first()
    )


def _filter_by_arrival(
    changes_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start is not None:
        changes_df = changes_df.filter(
            col("arrived_at") >= timestamp_ntz_literal(start)
        )
    if end is not None:
        changes_df = changes_df.filter(col("arrived_at") < timestamp_ntz_literal(end))
    return changes_df
