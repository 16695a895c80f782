"""How changes to the voter file affect ballots that have already been counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from earlytally.functions.ballots import has_id, is_outstanding, is_voted
from earlytally.functions.changes import is_delete, latest_first
from earlytally.functions.voters import party
from earlytally.operators.ranking import first_per_key
from earlytally.operators.skew import left_join_skewed
from earlytally.plans.ballots import (
    VOTER_KEY,
    without_location,
    deduplicate_election_ballots,
)
from earlytally.plans.changes import get_latest_updates
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.sources.folder import read_tables


def party_at_return_time(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Attribute each returned ballot to the county and party on file when it was received.

    Unlike the reports, the result does not change when a voter later moves or is rescored.
    """
    ballots, voters, updates = read_tables(
        spark, data_dir, "ballots", "voters", "voter_updates"
    )
    deduped_ballots = deduplicate_election_ballots(without_location(ballots), election)
    return attribute_returns(deduped_ballots, get_master_records(voters), updates)


def attribute_returns(
    ballots: DataFrame, master: DataFrame, updates: DataFrame
) -> DataFrame:
    """As-of join one election's votes to the latest update at or before their receipt date."""
    votes = with_registration(ballots.filter(has_id() & is_voted()), master)
    in_effect = col("changed_at") <= col("ballot_receipt_date")
    candidates = left_join_skewed(votes, _get_post_update_values(updates), VOTER_KEY)
    return first_per_key(
        candidates, VOTER_KEY, [in_effect.desc(), *latest_first("update_id")]
    ).select(
        *VOTER_KEY,
        "ballot_receipt_date",
        when(in_effect, col("update_id")).alias("update_id"),
        when(in_effect, col("new_county"))
        .otherwise(col("file_county"))
        .alias("county_name"),
        when(in_effect, col("new_party")).otherwise(col("party")).alias("party"),
    )


def voter_update_impact(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Show how many ballots the pending voter updates would move between counties and parties.

    Run it before switching to the new file, to explain the jump in the dashboard.
    """
    ballots, voters, updates = read_tables(
        spark, data_dir, "ballots", "voters", "voter_updates"
    )
    deduped_ballots = deduplicate_election_ballots(without_location(ballots), election)
    return count_moves(deduped_ballots, get_master_records(voters), updates)


def count_moves(ballots: DataFrame, master: DataFrame, updates: DataFrame) -> DataFrame:
    """Count voted and outstanding ballots whose county or party changes, by old and new value."""
    return (
        with_registration(ballots.filter(is_voted() | is_outstanding()), master)
        .withColumnsRenamed({"file_county": "old_county", "party": "old_party"})
        .join(
            _get_post_update_values(get_latest_updates(updates)),
            "identification_number",
        )
        .filter("old_county IS DISTINCT FROM new_county OR old_party != new_party")
        .groupBy("old_county", "old_party", "new_county", "new_party")
        .agg(
            count_if(is_voted()).alias("voted"),
            count_if(is_outstanding()).alias("outstanding"),
        )
    )


def _get_post_update_values(updates: DataFrame) -> DataFrame:
    """Return the voter's county and party after each update is applied."""
    return updates.select(
        col("state_file_id").alias("identification_number"),
        "update_id",
        "changed_at",
        when(~is_delete(), col("county_name")).alias("new_county"),
        when(is_delete(), "Unknown").otherwise(party()).alias("new_party"),
    )
