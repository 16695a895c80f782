"""Pace of ballot returns over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_diff,
    desc,
    explode,
    lag,
    least,
    lit,
    sequence,
    try_divide,
)

from earlytally.functions.ballots import is_voted, receipt_day
from earlytally.functions.lookup import array_literal
from earlytally.operators.measures import roll_up
from earlytally.operators.quantiles import exact_percentiles
from earlytally.plans.ballots import without_location, ignoring_precinct, kept_records
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.rules import PARTIES
from earlytally.scratch import materialize
from earlytally.sources.folder import read_table, read_tables

MILESTONES = {"quarter_at": 25, "half_at": 50, "ninety_at": 90}


def pace_vs_previous_election(
    spark: SparkSession, data_dir: str, *, max_days_out: int = 46
) -> DataFrame:
    """Compare each party's cumulative returns with the previous election at the same days out."""
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    deduped_ballots = kept_records(without_location(ballots))
    return compare_pace(
        deduped_ballots, get_master_records(voters), elections, max_days_out
    )


def compare_pace(
    deduped_ballots: DataFrame,
    master_records: DataFrame,
    elections: DataFrame,
    max_days_out: int,
) -> DataFrame:
    """Compute cumulative votes and pace per calendar election, party and `days_out`."""
    group_keys = ["election_name", "election_day", "party", "days_out"]
    days_out = least(date_diff("election_day", receipt_day()), lit(max_days_out))
    votes = (
        with_registration(deduped_ballots.filter(is_voted()), master_records)
        .join(elections, "election_name")
        .withColumn("days_out", days_out)
        .filter("days_out >= 0")
        .selectExpr(*group_keys, "1 AS arrived")
    )
    zero_rows = (
        elections.withColumn("party", explode(array_literal(PARTIES, "string")))
        .withColumn("days_out", explode(sequence(lit(0), lit(max_days_out))))
        .selectExpr(*group_keys, "0 AS arrived")
    )
    cumulative_window = Window.partitionBy("election_name", "party").orderBy(
        desc("days_out")
    )
    election_window = Window.partitionBy("party", "days_out").orderBy(
        "election_day", "election_name"
    )
    return (
        roll_up(votes.unionByName(zero_rows), group_keys, ["arrived"])
        .withColumn("returned", F.sum("arrived").over(cumulative_window))
        .withColumn("previous_returned", lag("returned").over(election_window))
        .withColumn("pace", try_divide("returned", "previous_returned"))
        .drop("election_day", "arrived")
    )


def return_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact times at which each locality reached 25%, 50% and 90% of its returns."""
    return find_milestones(
        kept_records(ignoring_precinct(read_table(spark, data_dir, "ballots")))
    )


def find_milestones(deduped_ballots: DataFrame) -> DataFrame:
    """Return the `voted` count and receipt time at each of `MILESTONES`, per election and locality."""
    group_keys = ["election_name", "locality_name"]
    receipt_counts = materialize(
        deduped_ballots.filter(is_voted())
        .groupBy(*group_keys, "ballot_receipt_date")
        .count()
    )
    milestones = exact_percentiles(
        receipt_counts, group_keys, "ballot_receipt_date", MILESTONES
    )
    return milestones.withColumnRenamed("count", "voted")
