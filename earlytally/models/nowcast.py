"""Adjust recent daily returns for late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    desc,
    explode,
    expr,
    greatest,
    lit,
    product,
    sequence,
    to_date,
)

from earlytally.defaults import START_DATE, TODAY
from earlytally.functions.ballots import is_voted, has_election_name, receipt_day
from earlytally.functions.changes import is_delete
from earlytally.operators.joins import join_null_safe
from earlytally.operators.measures import roll_up
from earlytally.plans.ballots import VOTER_ELECTION_KEY, without_location, kept_records
from earlytally.plans.changes import replay_ballot_changes
from earlytally.scratch import materialize
from earlytally.sources.folder import read_table


def nowcast_daily_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = START_DATE,
    today: date = TODAY
) -> DataFrame:
    """Estimate each day's final count of returned ballots once all have been reported.

    Offices report returns days late, so the most recent days are always undercounted. The
    chain-ladder method uses older days to estimate a day's completeness from its age.
    """
    return nowcast_days(
        read_table(spark, data_dir, "ballot_changes"), start_date, today
    )


def nowcast_days(changes: DataFrame, start_date: date, today: date) -> DataFrame:
    """Return `reported`, `completeness` and `expected` for each election and day with returns."""
    day_key = ["election_name", "receipt_day"]
    reported = materialize(_count_votes_by_delay(changes, start_date, today))
    counts_with_age = reported.withColumn(
        "age", date_diff(lit(today), "receipt_day") - 1
    )

    # Each receipt day contributes its growth to every age-to-age step observed for it so far.
    step_ratios = (
        counts_with_age.withColumn("step", explode(sequence("delay", "age")))
        .groupBy("election_name", col("step").alias("age"))
        .agg(expr("sum(if(delay < step, count, 0)) / sum(count) AS known_before"))
    )
    later_steps_window = (
        Window.partitionBy("election_name")
        .orderBy(desc("age"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    completeness = coalesce(product("known_before").over(later_steps_window), lit(1.0))
    return (
        roll_up(counts_with_age, [*day_key, "age"], ["count"])
        .join(
            step_ratios.withColumn("completeness", completeness),
            ["election_name", "age"],
        )
        .selectExpr(
            *day_key,
            "count AS reported",
            "completeness",
            "try_divide(count, completeness) AS expected"
        )
    )


def _count_votes_by_delay(
    changes: DataFrame, start_date: date, today: date
) -> DataFrame:
    """Count the votes valid as of `today` by election, receipt day and reporting delay in days."""
    known_changes = without_location(changes).filter(to_date("arrived_at") < today)
    known_changes = known_changes.withColumn("receipt_day", receipt_day())
    is_vote_in_range = (
        is_voted() & (col("receipt_day") >= start_date) & (col("receipt_day") < today)
    )
    vote_key = [*VOTER_ELECTION_KEY, "receipt_day"]
    current_votes = (
        kept_records(replay_ballot_changes(known_changes))
        .filter(is_vote_in_range)
        .select(*vote_key)
    )
    first_seen = (
        known_changes.filter(~is_delete() & has_election_name() & is_vote_in_range)
        .groupBy(*vote_key)
        .agg(F.min(to_date("arrived_at")).alias("shown_on"))
    )
    delay = greatest(date_diff("shown_on", "receipt_day"), lit(0)).alias("delay")
    votes_with_arrival = join_null_safe(current_votes, first_seen, vote_key)
    return votes_with_arrival.groupBy("election_name", "receipt_day", delay).count()
