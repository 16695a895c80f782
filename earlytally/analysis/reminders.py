"""Reminder lists of voters with an outstanding mail ballot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from earlytally.functions.ballots import is_outstanding, is_voted
from earlytally.operators.ordered import with_row_number
from earlytally.plans.ballots import VOTER_KEY, without_location, kept_records
from earlytally.plans.elections import resolve_election, filter_by_election
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.scratch import materialize, resolve_output_dir
from earlytally.sources.folder import read_tables
from earlytally.storage.tables import Table


def outstanding_voter_list(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    election: str | None = None
) -> DataFrame:
    """Write each county's list of voters to remind, with the most frequent voters first.

    The lists identify voters, so `out_dir` must be outside the published directory. Reading a
    county's files in filename order returns the rows in list order.
    """
    path = resolve_output_dir(spark, out_dir, "reminder-lists")
    reminders = list_outstanding(
        *read_tables(spark, data_dir, "ballots", "voters"), election
    )
    table = Table(
        spark, path, reminders.schema, stored_by="county_name", sorted_by=["list_no"]
    )
    table.replace(reminders)
    return table.read()


def list_outstanding(
    ballots: DataFrame, voters: DataFrame, election: str | None = None
) -> DataFrame:
    """Return registered voters with an outstanding ballot, numbered per county as `list_no`."""
    election = resolve_election(ballots, election)
    other_election_ballots = without_location(ballots).filter(
        col("election_name") != election
    )
    other_votes = (
        kept_records(other_election_ballots)
        .filter(is_voted())
        .groupBy(*VOTER_KEY)
        .count()
    )
    outstanding = (
        kept_records(filter_by_election(ballots, election), VOTER_KEY)
        .filter(is_outstanding())
        .join(other_votes, list(VOTER_KEY), "left")
    )
    reminders = with_registration(
        outstanding, get_master_records(voters), "inner"
    ).selectExpr(
        "identification_number",
        "ballot_status",
        "file_county AS county_name",
        "file_precinct AS precinct_name",
        "party",
        "coalesce(count, 0) AS other_votes",
    )
    sort_order = [desc("other_votes"), "identification_number"]
    return with_row_number(
        materialize(reminders), ["county_name"], sort_order, "list_no"
    )
