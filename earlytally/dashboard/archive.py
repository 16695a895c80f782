"""Backfill the reports for all elections in one pass, with one JSON folder per election."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earlytally.defaults import TODAY
from earlytally.plans.ballots import without_location, kept_records
from earlytally.plans.elections import resolve_election, filter_by_election
from earlytally.plans.tally import tally_ballots
from earlytally.reports.daily import DAILY_SCHEMA, count_days
from earlytally.reports.precincts import PRECINCT_SCHEMA, count_precincts
from earlytally.scratch import resolve_output_dir, stage
from earlytally.sources.folder import read_tables
from earlytally.storage.archive import Archive


def backfill_precinct_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    election: str | None = None,
    only_missing: bool = False,
) -> DataFrame:
    """Archive the precinct report for every election, and return the archive contents.

    Pass `election` to overwrite only that election's folder. To resume an interrupted run, pass
    `only_missing`: elections that are already archived are neither recomputed nor rewritten.
    """
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    archive = Archive(
        spark, resolve_output_dir(spark, out_dir, "precincts"), PRECINCT_SCHEMA
    )
    return _backfill(
        archive,
        ballots,
        lambda selected_ballots: build_precinct_reports(
            selected_ballots, voters, localities
        ),
        election,
        only_missing,
    )


def backfill_daily_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    election: str | None = None,
    only_missing: bool = False,
    today: date = TODAY,
) -> DataFrame:
    """Archive the daily trend for every election, and return the archive contents.

    `election` and `only_missing` limit the run as in `backfill_precinct_reports`.
    """
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    archive = Archive(spark, resolve_output_dir(spark, out_dir, "daily"), DAILY_SCHEMA)
    return _backfill(
        archive,
        ballots,
        lambda selected_ballots: build_daily_trends(
            selected_ballots, voters, elections, today
        ),
        election,
        only_missing,
    )


def build_precinct_reports(
    ballots: DataFrame, voters: DataFrame, localities: DataFrame
) -> DataFrame:
    """Build the precinct report for each named election."""
    tally = tally_ballots(kept_records(ballots), voters, keep=["election_name"])
    report = count_precincts(tally, localities, by=["election_name"])
    return report.withColumnRenamed("election_name", "ElectionName")


def build_daily_trends(
    ballots: DataFrame, voters: DataFrame, elections: DataFrame, today: date
) -> DataFrame:
    """Build each named election's daily trend. Elections not in the calendar have no start date."""
    tally = tally_ballots(
        kept_records(without_location(ballots)), voters, keep=["election_name"]
    )
    tally_with_dates = tally.join(elections, "election_name", "left")
    report = count_days(
        tally_with_dates, col("start_date"), today, by=["election_name"]
    )
    return report.withColumnRenamed("election_name", "ElectionName")


def _backfill(
    archive: Archive,
    ballots: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    election: str | None,
    only_missing: bool,
) -> DataFrame:
    if election is not None:
        ballots = filter_by_election(ballots, resolve_election(ballots, election))
    if only_missing:
        archived = (
            archive.read().select(col("ElectionName").alias("election_name")).distinct()
        )
        archive.add(
            build_report(ballots.join(stage(archived), "election_name", "left_anti"))
        )
    else:
        archive.replace(build_report(ballots), election)
    return archive.read()
