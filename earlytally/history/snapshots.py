"""Differences between consecutive daily snapshots of the ballot list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, to_date, when

from earlytally.functions.ballots import is_voted, receipt_day
from earlytally.plans.ballots import (
    VOTER_ELECTION_KEY,
    without_location,
    ignoring_precinct,
    kept_records,
)
from earlytally.plans.elections import get_active_elections
from earlytally.plans.snapshots import (
    with_previous_value,
    filter_by_series,
    build_snapshot_series,
)
from earlytally.reports.precincts import report_precincts_by_list, sum_counties
from earlytally.sources.folder import read_tables


def snapshot_voter_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the voters whose deduplicated record was added, changed or removed between snapshots."""
    snapshots, manifests = read_tables(
        spark, data_dir, "ballot_snapshots", "snapshot_manifests"
    )
    return diff_snapshots(snapshots, build_snapshot_series(manifests))


def diff_snapshots(snapshots: DataFrame, series: DataFrame) -> DataFrame:
    """Return one row per snapshot, election and voter whose status or receipt changed.

    Each snapshot is compared with the previous one, so the first produces no rows.
    """
    state = struct("ballot_status", "ballot_receipt_date")
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    deduplicated = _deduplicate_per_snapshot(snapshots)
    pairs = with_previous_value(deduplicated, VOTER_ELECTION_KEY, state, series)
    return (
        filter_by_series(pairs, series.filter(isnotnull("previous_id")))
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_kind", change_kind)
        .selectExpr(
            "snapshot_id",
            "election_name",
            "identification_number",
            "change_kind",
            "old.ballot_status AS old_status",
            "old.ballot_receipt_date AS old_receipt",
            "new.ballot_status AS new_status",
            "new.ballot_receipt_date AS new_receipt",
        )
    )


def snapshot_county_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each county's published totals per snapshot, with deltas from the previous one."""
    snapshots, manifests, voters, localities = read_tables(
        spark,
        data_dir,
        "ballot_snapshots",
        "snapshot_manifests",
        "voters",
        "localities",
    )
    return compute_county_trends(
        snapshots, build_snapshot_series(manifests), voters, localities
    )


def compute_county_trends(
    snapshots: DataFrame, series: DataFrame, voters: DataFrame, localities: DataFrame
) -> DataFrame:
    """Compute totals per snapshot and county. Deltas are null where the active election is new."""
    ballots = ignoring_precinct(filter_by_series(snapshots, series))
    elections = get_active_elections(ballots, "snapshot_id")
    precincts = report_precincts_by_list(
        ballots, "snapshot_id", elections, ignoring_precinct(voters), localities
    )
    counties = sum_counties(precincts, by=["snapshot_id"])
    previous_elections = elections.toDF("previous_id", "previous_election")
    snapshot_elections = series.join(elections, "snapshot_id").join(
        previous_elections, "previous_id", "left"
    )
    is_same_election = col("election_name") == col("previous_election")
    deltas = [
        when(
            is_same_election, expr(f"new.{count_col} - coalesce(old.{count_col}, 0)")
        ).alias(delta_col)
        for count_col, delta_col in (
            ("VotedCount", "VotedChange"),
            ("OutCount", "OutChange"),
        )
    ]
    return (
        with_previous_value(
            counties, ["CountyName"], struct("VotedCount", "OutCount"), series
        )
        .filter(isnotnull("new"))
        .join(snapshot_elections, "snapshot_id")
        .select(
            col("snapshot_id").alias("SnapshotId"),
            col("election_name").alias("ElectionName"),
            "CountyName",
            "new.*",
            *deltas,
        )
    )


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late entries and corrections revised previously published daily counts."""
    snapshots, manifests = read_tables(
        spark, data_dir, "ballot_snapshots", "snapshot_manifests"
    )
    return find_restatements(snapshots, build_snapshot_series(manifests))


def find_restatements(snapshots: DataFrame, series: DataFrame) -> DataFrame:
    """Find days that had ended before one snapshot but have a different count in the next."""
    daily_counts = (
        _deduplicate_per_snapshot(without_location(snapshots))
        .filter(is_voted())
        .groupBy("snapshot_id", "election_name", receipt_day().alias("receipt_day"))
        .count()
    )
    return (
        with_previous_value(
            daily_counts, ["election_name", "receipt_day"], col("count"), series
        )
        .join(series, "snapshot_id")
        .filter(col("receipt_day") < to_date("previous_taken_at"))
        .selectExpr(
            "snapshot_id",
            "election_name",
            "receipt_day",
            "coalesce(old, 0) AS old_count",
            "coalesce(new, 0) AS new_count",
        )
        .withColumn("revision", col("new_count") - col("old_count"))
        .filter("revision != 0")
    )


def _deduplicate_per_snapshot(snapshots: DataFrame) -> DataFrame:
    return kept_records(snapshots, [*VOTER_ELECTION_KEY, "snapshot_id"])
