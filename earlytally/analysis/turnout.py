"""Turnout and return rates relative to the voters who could have returned a ballot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc

from earlytally.functions.ballots import has_receipt, is_ongoing, is_voted
from earlytally.operators.joins import join_null_safe
from earlytally.operators.ordered import OrderedGroups
from earlytally.plans.ballots import without_location, kept_records
from earlytally.plans.voters import (
    build_electorate,
    get_master_records,
    with_registration,
)
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables


def precinct_turnout(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Measure each precinct's early turnout as a share of all its registered voters.

    The precinct report only includes voters with a ballot, so it cannot distinguish a
    high-turnout precinct from a large one.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return rank_turnout(build_electorate(ballots, voters, election))


def rank_turnout(electorate: DataFrame) -> DataFrame:
    """Compute turnout per precinct and rank it within the county. Ties share a rank."""
    precincts = materialize(
        electorate.groupBy("county_name", "precinct_name")
        .agg(
            count("*").alias("registered"),
            count_if(~col("has_ballot")).alias("no_ballot"),
            count_if("voted").alias("voted"),
            count_if("outstanding").alias("outstanding"),
        )
        .withColumn("turnout", col("voted") / col("registered"))
    )
    rank_keys = ["county_name", "turnout"]
    ranks = (
        OrderedGroups.of(
            precincts.groupBy(*rank_keys).count(), ["county_name"], [desc("turnout")]
        )
        .with_running_sum("as_high", col("count"))
        .rows()
        .selectExpr(*rank_keys, "as_high - count + 1 AS county_rank")
    )
    return join_null_safe(precincts, ranks, rank_keys)


def ongoing_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many ongoing mail voters return their ballot, per election, county and party.

    Historical rates indicate how many of the currently outstanding ballots are likely to be returned.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return compute_ongoing_return_rates(
        kept_records(without_location(ballots)), get_master_records(voters)
    )


def compute_ongoing_return_rates(
    deduped_ballots: DataFrame, master_records: DataFrame
) -> DataFrame:
    """Count ongoing mail voters as voted, received but uncounted, or outstanding, with the return rate."""
    return (
        with_registration(deduped_ballots.filter(is_ongoing()), master_records)
        .groupBy("election_name", col("file_county").alias("county_name"), "party")
        .agg(
            count("*").alias("listed"),
            count_if(is_voted()).alias("voted"),
            count_if(has_receipt() & ~is_voted()).alias("uncounted"),
            count_if(~has_receipt()).alias("outstanding"),
        )
        .withColumn("return_rate", col("voted") / col("listed"))
    )
