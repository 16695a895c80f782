"""Anomaly detection for precincts that deviate from their historical share of county returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from earlytally.functions.ballots import is_voted
from earlytally.operators.measures import roll_up
from earlytally.operators.skew import prepare_for_skew_join
from earlytally.plans.ballots import without_location, kept_records
from earlytally.plans.calendar import Calendar, each_place
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables

_PRECINCT_KEYS = ["file_county", "file_precinct"]


def precinct_return_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which precincts return far fewer or more ballots than their history would predict.

    The baseline is the precinct's share of its county's returns across all earlier elections.
    `z_score` measures the difference in standard deviations of a binomial count.
    """
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    return score_precincts(ballots, voters, Calendar.of(elections))


def score_precincts(
    ballots: DataFrame, voters: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute expected votes and a z-score per precinct for every election after the first.

    A precinct is included from the first election in which it has a vote.
    """
    votes = kept_records(calendar.placed(without_location(ballots))).filter(is_voted())
    vote_counts = materialize(
        with_registration(votes, get_master_records(voters), "inner")
        .dropna(subset=_PRECINCT_KEYS)
        .groupBy(*_PRECINCT_KEYS, "place")
        .agg(count("*").alias("voted"))
    )
    first_elections = vote_counts.groupBy(*_PRECINCT_KEYS).agg(
        F.min("place").alias("place")
    )
    election_grid = first_elections.withColumn(
        "place", each_place(col("place"), calendar.last)
    )
    running_total = F.sum("voted").over(
        Window.partitionBy(*_PRECINCT_KEYS).orderBy("place")
    )
    precinct_counts = vote_counts.unionByName(election_grid, allowMissingColumns=True)
    precinct_counts = roll_up(precinct_counts, [*_PRECINCT_KEYS, "place"], ["voted"])
    precinct_counts = precinct_counts.withColumn(
        "past_voted", running_total - col("voted")
    ).filter("place > 0")
    county_totals = precinct_counts.groupBy("file_county", "place").agg(
        expr("double(sum(voted)) AS total"), expr("double(sum(past_voted)) AS past")
    )
    precinct_counts = precinct_counts.join(
        prepare_for_skew_join(county_totals), ["file_county", "place"]
    )
    return calendar.named(precinct_counts, "place").selectExpr(
        "election_name",
        "file_county AS county_name",
        "file_precinct AS precinct_name",
        "voted",
        "past_voted",
        "try_divide(total * past_voted, past) AS expected",
        """try_divide(
            voted * past - total * past_voted, sqrt(total * past_voted * (past - past_voted))
        ) AS z_score""",
    )
