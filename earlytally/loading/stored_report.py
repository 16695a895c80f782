"""Incrementally refresh a stored precinct report by merging only the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from earlytally.operators.joins import join_null_safe
from earlytally.plans.elections import get_active_elections
from earlytally.plans.snapshots import get_latest_snapshots, filter_by_snapshots
from earlytally.reports.precincts import (
    COUNT_COLUMNS,
    PRECINCT_KEY,
    PRECINCT_SCHEMA,
    report_precincts_by_list,
)
from earlytally.schemas import TEXT, extend, schema_of
from earlytally.scratch import materialize, resolve_output_dir
from earlytally.sources.folder import read_tables
from earlytally.storage.tables import KeyedTable


def incremental_precinct_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update a stored precinct report to the latest snapshot, writing only changed rows.

    Returns every row of the old and new report with its `MergeAction`. On the first run, the
    stored report is initialized from the second-latest snapshot.
    """
    snapshots, manifests, voters, localities = read_tables(
        spark,
        data_dir,
        "ballot_snapshots",
        "snapshot_manifests",
        "voters",
        "localities",
    )
    path = resolve_output_dir(spark, out_dir, "precinct-report")
    table = KeyedTable(
        spark, path, extend(PRECINCT_SCHEMA, schema_of(MergeAction=TEXT)), PRECINCT_KEY
    )
    is_first_run = not table.exists()
    latest_snapshots = get_latest_snapshots(manifests, 2 if is_first_run else 1)
    ballots = filter_by_snapshots(snapshots, latest_snapshots)
    elections = get_active_elections(ballots, "snapshot_id")
    reports = materialize(
        report_precincts_by_list(ballots, "snapshot_id", elections, voters, localities)
    )
    if is_first_run:
        initial_report = filter_by_snapshots(reports, latest_snapshots[:-1])
        table.replace(initial_report.withColumn("MergeAction", lit("insert")))

    current_report = table.read().filter("MergeAction != 'delete'")
    actions = materialize(
        diff_reports(
            current_report, filter_by_snapshots(reports, latest_snapshots[-1:])
        )
    )
    table.append(actions.filter("MergeAction != 'unchanged'"))
    return actions


def diff_reports(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Compute each row's `MergeAction` between two reports. Deleted rows keep their old counts."""
    counts = struct(*COUNT_COLUMNS)
    joined = join_null_safe(
        stored.select(*PRECINCT_KEY, counts.alias("stored")),
        new.select(*PRECINCT_KEY, counts.alias("new")),
        PRECINCT_KEY,
        "full",
    )
    action = (
        when(isnull("stored"), "insert")
        .when(isnull("new"), "delete")
        .when(col("stored") != col("new"), "update")
        .otherwise("unchanged")
    )
    merged = joined.withColumn("shown", coalesce("new", "stored"))
    return merged.select(*PRECINCT_KEY, action.alias("MergeAction"), "shown.*")
