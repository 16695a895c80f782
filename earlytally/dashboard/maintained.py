"""Daily incremental job for the stored ballot list and voter file: load, merge, then publish."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from earlytally.dashboard.refresh import Edition, publish_dashboard, read_dashboard
from earlytally.defaults import NOW
from earlytally.functions.dates import timestamp_ntz_literal
from earlytally.loading.ballot_list import get_newer_changes, open_ballot_records
from earlytally.loading.exports import ExportTables, load_ballot_export
from earlytally.loading.voter_file import merge_voter_updates
from earlytally.operators.parallel import run_concurrently
from earlytally.operators.small import literal_frame
from earlytally.plans.changes import drop_deleted
from earlytally.plans.elections import NoElectionError
from earlytally.schemas import BALLOTS_SCHEMA, TIMESTAMP_NTZ, schema_of
from earlytally.scratch import resolve_output_dir, get_scratch_dir, stage_partitions
from earlytally.sources.folder import read_tables
from earlytally.storage.documents import FIELDS_SCHEMA
from earlytally.storage.files import HadoopFileSystem
from earlytally.storage.tables import Table

log = logging.getLogger(__name__)

DEFAULT_RUN_TIMES = (datetime(2023, 11, 7, 7), datetime(2026, 3, 30, 7), NOW)


def refresh_from_maintained_list(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    mornings: Sequence[datetime] = DEFAULT_RUN_TIMES,
    source: str = "ballots",
    ignore_case: bool = False,
) -> DataFrame:
    """Load the exports, then merge new changes and publish for each run time in `mornings`.

    The dashboard is written to ``site`` under `out_dir`. The ``exports``, ``ballot_records`` and
    ``voter_file`` subfolders match the outputs of `load_ballot_export`, `merge_ballot_changes` and
    `upsert_voter_file`, so those jobs can also be run on them. Dates come from the calendar.

    Each run's published output is recorded and returned with its `run_no`; runs that are already
    recorded are skipped. A run whose ballot list contains no election publishes nothing.
    """
    out_dir = resolve_output_dir(spark, out_dir, "maintained")
    load_ballot_export(spark, data_dir, out_dir=f"{out_dir}/exports")
    mornings = sorted(mornings)
    # Run times within the same second share a run table, so only the first is executed.
    unique_run_times = [
        next(group)
        for _, group in groupby(
            mornings, lambda run_time: run_time.replace(microsecond=0)
        )
    ]
    pending_run_times = [
        run_time
        for run_time in unique_run_times
        if not _open_run_table(spark, out_dir, run_time).exists()
    ]
    if pending_run_times:
        _run_daily_batches(
            spark, data_dir, out_dir, pending_run_times, source, ignore_case
        )
    run_outputs = [
        _open_run_table(spark, out_dir, run_time)
        .read()
        .select(lit(run_no).alias("run_no"), "*")
        for run_no, run_time in enumerate(mornings, start=1)
    ]
    return reduce(DataFrame.unionByName, run_outputs)


def _open_run_table(spark: SparkSession, out_dir: str, run_time: datetime) -> Table:
    return Table(spark, f"{out_dir}/mornings/{run_time:%Y%m%dT%H%M%S}", FIELDS_SCHEMA)


def _run_daily_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    mornings: Sequence[datetime],
    source: str,
    ignore_case: bool,
) -> None:
    """Run the batches in order and record their output, scanning each change log once."""
    changes, voters, updates, localities, calendar = read_tables(
        spark,
        data_dir,
        "ballot_changes",
        "voters",
        "voter_updates",
        "localities",
        "elections",
    )
    with HadoopFileSystem(spark).staging_folder(get_scratch_dir(spark)) as scratch_dir:
        log_batches = run_concurrently(
            spark,
            lambda: _split_log_by_run(changes, "arrived_at", mornings, scratch_dir),
            lambda: _split_log_by_run(updates, "changed_at", mornings, scratch_dir),
        )
        for run_time, new_changes, new_updates in zip(
            mornings, *log_batches, strict=True
        ):
            edition = Edition(
                run_time, source=source, calendar=calendar, ignore_case=ignore_case
            )
            fields = _run_daily_batch(
                new_changes, voters, new_updates, localities, out_dir, edition
            )
            _open_run_table(spark, out_dir, run_time).replace(fields)


def _split_log_by_run(
    entries: DataFrame,
    timestamp_col: str,
    mornings: Sequence[datetime],
    scratch_dir: str,
) -> list[DataFrame]:
    """Split a change log into one batch per run, each with the entries since the previous run.

    The first batch has no lower bound, since late-arriving entries may predate an earlier run.
    """
    cutoff_filters = [
        col(timestamp_col) <= timestamp_ntz_literal(run_time) for run_time in mornings
    ]
    entries = entries.filter(cutoff_filters[-1])
    if len(mornings) == 1:
        return [entries]
    batch_index = coalesce(
        *[when(condition, i) for i, condition in enumerate(cutoff_filters)]
    )
    return stage_partitions(entries, batch_index, len(mornings), scratch_dir)


def _run_daily_batch(
    changes: DataFrame,
    voters: DataFrame,
    updates: DataFrame,
    localities: DataFrame,
    out_dir: str,
    edition: Edition,
) -> DataFrame:
    """Merge one batch of ballot changes and voter updates, then publish. Merges are idempotent."""
    spark = changes.sparkSession
    run_time = edition.now
    _update_watermark(
        Table(spark, f"{out_dir}/clock", schema_of(now=TIMESTAMP_NTZ)), run_time
    )
    records = open_ballot_records(spark, f"{out_dir}/ballot_records")

    def merge_changes() -> None:
        if not changes.isEmpty():
            records.append(get_newer_changes(records, changes))

    _, voter_file = run_concurrently(
        spark,
        merge_changes,
        lambda: merge_voter_updates(
            voters, updates, f"{out_dir}/voter_file", dated=True
        ),
    )
    exported = (
        ExportTables(spark, f"{out_dir}/exports")
        .ballots.read()
        .select(*BALLOTS_SCHEMA.names)
    )
    ballots = exported.unionByName(
        drop_deleted(records.read()).select(*BALLOTS_SCHEMA.names)
    )
    try:
        publish_dashboard(ballots, voter_file, localities, f"{out_dir}/site", edition)
    except NoElectionError:
        log.warning("the list of %s names no election; nothing is published", run_time)
        return literal_frame(spark, FIELDS_SCHEMA)
    return read_dashboard(spark, f"{out_dir}/site")


def _update_watermark(watermark_table: Table, run_time: datetime) -> None:
    if (
        not watermark_table.read()
        .filter(col("now") > timestamp_ntz_literal(run_time))
        .isEmpty()
    ):
        raise ValueError(f"the stored tables are already past {run_time}")
    watermark_table.replace(
        literal_frame(
            watermark_table.spark,
            watermark_table.schema,
            [(timestamp_ntz_literal(run_time),)],
        )
    )
