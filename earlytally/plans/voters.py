"""The voter file deduplicated to one row per state id, for joins that must not fan out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, isnotnull

from earlytally.functions.ballots import channel, is_outstanding, is_voted
from earlytally.functions.voters import party, party_or_unknown, support_score
from earlytally.operators.ranking import first_per_key
from earlytally.plans.ballots import without_location, deduplicate_election_ballots


def get_master_records(voters: DataFrame) -> DataFrame:
    """Return the full row of the latest registration for each state id, with a `party` column."""
    tie_breakers = ("county_name", "precinct_name", "likely_party", "dem_support")
    newest_first = [
        desc_nulls_last("voter_file_id"),
        *map(asc_nulls_last, tie_breakers),
    ]
    voters_with_id = voters.filter(isnotnull("state_file_id")).withColumn(
        "dem_support", support_score()
    )
    return first_per_key(voters_with_id, ["state_file_id"], newest_first).withColumn(
        "party", party()
    )


def with_registration(
    df: DataFrame, master_records: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the voter's `file_county`, `file_precinct` and `party` by joining on voter id.

    A left join keeps unmatched rows, with a null county and precinct and party 'Unknown'.
    """
    registrations = master_records.selectExpr(
        "state_file_id AS identification_number",
        "county_name AS file_county",
        "precinct_name AS file_precinct",
        "party",
    )
    joined = df.join(registrations, "identification_number", how)
    return joined.withColumn("party", party_or_unknown())


def build_electorate(
    ballots: DataFrame, voters: DataFrame, election: str | None = None
) -> DataFrame:
    """Return every master record with its ballot status in one election, by default the active one.

    Adds `has_ballot`, `voted`, `outstanding` and `channel`. Unmatched ballots are excluded.
    """
    master_records = get_master_records(voters)
    deduped_ballots = deduplicate_election_ballots(
        without_location(ballots), election
    ).selectExpr(
        "identification_number AS state_file_id",
        "ballot_status",
        "ballot_receipt_date",
        "ongoing",
    )
    return master_records.join(deduped_ballots, "state_file_id", "left").select(
        *master_records.columns,
        isnotnull("ballot_status").alias("has_ballot"),
        is_voted().alias("voted"),
        is_outstanding().alias("outstanding"),
        channel().alias("channel"),
    )
