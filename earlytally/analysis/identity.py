"""Entity resolution for state ids. Re-registering keeps one of a voter's two ids and replaces the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from earlytally.functions.ballots import has_id, is_voted
from earlytally.operators.components import connected_components
from earlytally.operators.measures import roll_up
from earlytally.operators.ranking import first_per_key
from earlytally.operators.skew import with_group_aggregates
from earlytally.plans.ballots import ignoring_precinct, kept_records
from earlytally.scratch import materialize
from earlytally.sources.folder import read_table, read_tables


def voter_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the state ids that belong to one person through chains of re-registrations.

    Each person is identified by their smallest state id.
    """
    return cluster_identities(read_table(spark, data_dir, "voters"))


def cluster_identities(voters: DataFrame) -> DataFrame:
    """Return every state id with its `person_id` and that person's id count."""
    linked_ids = with_group_aggregates(
        find_linked_ids(voters), ["person_id"], id_count=count("*")
    )
    state_ids = voters.select("state_file_id").dropna().distinct()
    return state_ids.join(linked_ids, "state_file_id", "left").selectExpr(
        "state_file_id",
        "coalesce(person_id, state_file_id) AS person_id",
        "coalesce(id_count, 1) AS id_count",
    )


def find_linked_ids(voters: DataFrame) -> DataFrame:
    """Return `state_file_id` and `person_id` for persons with more than one state id.

    State ids that share a voter-file id are each linked to the smallest one rather than pairwise.
    """
    id_pairs = voters.select("state_file_id", "voter_file_id").dropna()
    edges = with_group_aggregates(
        id_pairs, ["voter_file_id"], smallest=F.min("state_file_id")
    )
    return connected_components(edges.drop("voter_file_id")).toDF(
        "state_file_id", "person_id"
    )


def person_level_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns by person instead of by id, to measure double counting."""
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return count_persons(
        kept_records(ignoring_precinct(ballots)), find_linked_ids(voters)
    )


def count_persons(deduped_ballots: DataFrame, linked_ids: DataFrame) -> DataFrame:
    """Count votes and distinct persons who voted per election and locality.

    A person is attributed to the locality where they voted first. Only the few votes with linked
    ids need to be shuffled by person.
    """
    group_keys = ["election_name", "locality_name"]
    votes = materialize(
        deduped_ballots.filter(has_id() & is_voted())
        .join(linked_ids, col("identification_number") == col("state_file_id"), "left")
        .select(
            *group_keys, "identification_number", "ballot_receipt_date", "person_id"
        )
    )
    first_votes = first_per_key(
        votes.filter(isnotnull("person_id")),
        ["person_id", "election_name"],
        ["ballot_receipt_date", "identification_number"],
    )
    partial_counts = votes.selectExpr(
        *group_keys, "1 AS voted_ids", "int(person_id IS NULL) AS voted_persons"
    ).unionByName(
        first_votes.selectExpr(*group_keys, "0 AS voted_ids", "1 AS voted_persons")
    )
    return roll_up(
        partial_counts, group_keys, ["voted_ids", "voted_persons"]
    ).withColumn("double_counted", col("voted_ids") - col("voted_persons"))
