"""Republish the dashboard when a new snapshot of the ballot list arrives."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earlytally.dashboard.refresh import Edition, publish_dashboard, read_dashboard
from earlytally.defaults import ELECTION_DAY, START_DATE
from earlytally.functions.ballots import has_election_name
from earlytally.operators.small import literal_frame
from earlytally.plans.snapshots import (
    Snapshot,
    get_latest_snapshots,
    filter_by_series,
    filter_by_snapshots,
)
from earlytally.schemas import LONG
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import read_tables, stream_table
from earlytally.storage.documents import FIELDS_SCHEMA
from earlytally.storage.files import HadoopFileSystem
from earlytally.streaming.batches import MicroBatch, run_stream

log = logging.getLogger(__name__)


class PublicationLog:
    """Track which snapshots have begun and finished publishing, with one marker file per event."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark)
        self._folder = folder

    def note(self, event: str, snapshot_id: int) -> None:
        """Record a 'begun' or 'finished' event for a snapshot."""
        path = f"{self._folder}/{event}/{snapshot_id}"
        if not self._files.exists(path):
            self._files.write_text(path, "")

    def newest(self, event: str) -> int | None:
        """Return the highest snapshot id recorded for the event, or None if there is none."""
        return max(map(int, self._files.names(f"{self._folder}/{event}")), default=None)

    def allows(self, snapshot_id: int) -> bool:
        """Return True unless this snapshot is already published or a newer one may have written files."""
        last_begun_id = self.newest("begun")
        last_finished_id = self.newest("finished")
        return last_begun_id is None or (
            snapshot_id >= last_begun_id and snapshot_id != last_finished_id
        )


def refresh_on_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    start_date: date = START_DATE,
    election_day: date = ELECTION_DAY,
    source: str = "ballots",
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Republish the dashboard in ``<out_dir>/site`` whenever a newer complete snapshot arrives.

    The job watches the manifests rather than the data, so it never reads a partial snapshot.
    Returns the contents of the published files and their source `snapshot_id`.
    """
    out_dir = resolve_output_dir(spark, out_dir, "snapshot-dashboard")
    site_dir = f"{out_dir}/site"
    publication_log = PublicationLog(spark, f"{out_dir}/publications")
    edition = Edition(start_date=start_date, election_day=election_day, source=source)

    def publish_latest_snapshot(batch: MicroBatch) -> None:
        if not any(
            publication_log.allows(latest.id)
            for latest in get_latest_snapshots(batch.rows, 1)
        ):
            return
        snapshot_rows, voters, localities = read_tables(
            spark, data_dir, "ballot_snapshots", "voters", "localities"
        )
        snapshot = _find_latest_snapshot_with_election(snapshot_rows, batch.rows)
        if snapshot is not None and publication_log.allows(snapshot.id):
            publication_log.note("begun", snapshot.id)
            current_edition = replace(edition, now=snapshot.taken_at)
            publish_dashboard(
                filter_by_snapshots(snapshot_rows, [snapshot]),
                voters,
                localities,
                site_dir,
                current_edition,
            )
            publication_log.note("finished", snapshot.id)

    manifest_stream = stream_table(
        spark, data_dir, "snapshot_manifests", files_per_batch
    )
    run_stream(manifest_stream, out_dir, publish_latest_snapshot, poll_seconds)

    published_id = publication_log.newest("finished")
    fields = literal_frame(spark, FIELDS_SCHEMA)
    if published_id is not None:
        fields = read_dashboard(spark, site_dir)
    return fields.select(lit(published_id).cast(LONG).alias("snapshot_id"), "*")


def _find_latest_snapshot_with_election(
    snapshot_rows: DataFrame, manifests: DataFrame
) -> Snapshot | None:
    """Return the latest snapshot in `manifests` with an election name, reading older ones only if needed."""
    rows_with_election = snapshot_rows.filter(has_election_name())
    latest = get_latest_snapshots(manifests, 1)
    if filter_by_snapshots(rows_with_election, latest).isEmpty():
        log.warning("snapshot %s names no election and is skipped", latest[0].id)
        latest = get_latest_snapshots(
            filter_by_series(
                manifests, rows_with_election.select("snapshot_id").distinct()
            ),
            1,
        )
    return next(iter(latest), None)
