"""Record-level transformations used by every report, exposed as standalone jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from earlytally.functions.ballots import channel, is_outstanding, is_voted
from earlytally.functions.voters import party
from earlytally.operators.skew import left_join_skewed
from earlytally.plans.ballots import deduplicate_election_ballots, kept_records
from earlytally.plans.elections import (
    NoElectionError,
    get_election_activity,
    get_active_election,
)
from earlytally.scratch import materialize
from earlytally.sources.folder import read_table, read_tables


def active_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the elections and flag the one with the most recent ballot activity.

    Reports default to that election, so they switch to the next one without a config change.
    """
    return mark_active_election(read_table(spark, data_dir, "ballots"))


def mark_active_election(ballots: DataFrame) -> DataFrame:
    """Return each named election with its `last_receipt`; exactly one has `is_active` set."""
    activity = materialize(get_election_activity(ballots))
    active_name = get_active_election(activity)
    if active_name is None:
        raise NoElectionError
    return activity.withColumn("is_active", col("election_name") == active_name)


def resolved_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ballot list to one record per voter and election.

    Offices add a record whenever a ballot is reissued or changes status, so a raw row count would
    overcount voters. Records are ranked by most resolved status, then by latest receipt date.
    """
    return kept_records(read_table(spark, data_dir, "ballots"))


def classified_ballots(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Enrich each voter's ballot with location, party, channel and voted/outstanding flags.

    The precinct report aggregates these rows, so use them to trace a count back to its voters.
    """
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    return classify_ballots(
        deduplicate_election_ballots(ballots, election), voters, localities
    )


def classify_ballots(
    deduped_ballots: DataFrame, voters: DataFrame, localities: DataFrame
) -> DataFrame:
    """Left join one election's deduplicated ballots to the voter file and crosswalk.

    A ballot yields one row per combination of matches. County and precinct each come from the
    voter file, falling back to the election office's value when null.
    """
    registrations = voters.withColumnsRenamed(
        {
            "state_file_id": "identification_number",
            "county_name": "file_county",
            "precinct_name": "file_precinct",
        }
    )
    return (
        left_join_skewed(deduped_ballots, registrations, ["identification_number"])
        .join(localities, "locality_name", "left")
        .select(
            "identification_number",
            "voter_file_id",
            "ballot_receipt_date",
            coalesce("file_county", "county_name").alias("county_name"),
            coalesce("file_precinct", "precinct_name").alias("precinct_name"),
            party().alias("party"),
            channel().alias("channel"),
            is_voted().alias("voted"),
            is_outstanding().alias("outstanding"),
        )
    )
