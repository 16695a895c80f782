"""Forecast final early returns from the returns to date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from earlytally.functions.ballots import is_voted, receipt_day
from earlytally.models.regression import fit_linear_regression
from earlytally.operators.measures import roll_up
from earlytally.plans.ballots import without_location, kept_records
from earlytally.plans.calendar import Calendar, each_place
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables

# Examples (one per county and past election) the regression needs to outperform a simple ratio.
_MIN_TRAINING_EXAMPLES = 20


def forecast_final_returns(
    spark: SparkSession, data_dir: str, *, days_out: int = 14
) -> DataFrame:
    """Forecast each county's final early returns, `days_out` days before the latest election.

    The output includes the actual `final_returned`, so forecasts can be backtested.
    """
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    return forecast_counties(ballots, voters, Calendar.of(elections), days_out)


def forecast_counties(
    ballots: DataFrame, voters: DataFrame, calendar: Calendar, days_out: int
) -> DataFrame:
    """Forecast each county's total as its returns to date plus a regression estimate of the rest.

    A small county's own early count is noisy, so the second predictor is the statewide early count
    times the county's vote share in the other past elections. If the history is too short or too
    uniform to fit, the returns to date are scaled by the historical growth ratio instead.
    """
    counts = materialize(_count_early_and_final(ballots, voters, calendar, days_out))
    election_window = Window.partitionBy("place")
    county_window = Window.partitionBy("county_name")
    early_count = col("returned_so_far")
    final_count = col("final_returned")
    is_past = col("place") < calendar.last
    past_votes = when(is_past, final_count).otherwise(0)
    historical_share = try_divide("elsewhere", F.sum("elsewhere").over(election_window))
    # The data is aggregated to one row per county and election, which bounds both windows.
    counts = counts.withColumn(
        "elsewhere", F.sum(past_votes).over(county_window) - past_votes
    ).withColumn(
        "usual_so_far",
        coalesce(
            historical_share * F.sum(early_count).over(election_window), early_count
        ),
    )
    training = counts.filter(is_past)
    expected_early = col("usual_so_far")
    growth = coalesce(
        try_divide(F.sum(final_count - early_count), F.sum(early_count)), lit(0.0)
    )
    num_examples, past_growth = training.agg(count_if(final_count > 0), growth).first()
    remaining = early_count * past_growth
    if num_examples >= _MIN_TRAINING_EXAMPLES:
        # A count's variance grows with its size, so downweight large counties in the fit.
        weight = 1 / (expected_early + 1)
        remaining = fit_linear_regression(
            training,
            [early_count, expected_early],
            final_count - early_count,
            weight,
            remaining,
            intercept=False,
        )
    forecast = early_count + greatest(remaining, lit(0.0))
    return counts.filter(~is_past).select(
        "county_name", early_count, final_count, forecast.alias("forecast")
    )


def _count_early_and_final(
    ballots: DataFrame, voters: DataFrame, calendar: Calendar, days_out: int
) -> DataFrame:
    """Count early and final votes for every county and election index (`place`)."""
    votes = kept_records(calendar.placed(without_location(ballots))).filter(is_voted())
    early_count = count_if(receipt_day() <= date_sub("election_day", days_out))
    counts = materialize(
        with_registration(votes, get_master_records(voters), "right")
        .filter(isnotnull("file_county"))
        .groupBy(col("file_county").alias("county_name"), "place")
        .agg(
            early_count.alias("returned_so_far"), count("place").alias("final_returned")
        )
    )
    counties = counts.select("county_name").distinct()
    county_election_grid = counties.withColumn("place", each_place(0, calendar.last))
    dense_counts = counts.filter(isnotnull("place")).unionByName(
        county_election_grid, allowMissingColumns=True
    )
    return roll_up(
        dense_counts, ["county_name", "place"], ["returned_so_far", "final_returned"]
    )
