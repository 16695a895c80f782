"""Predict each voter's probability of voting early in the latest calendar election.

Both models train on earlier elections, predicting each from the history before it. Voters with
the same history and party code are aggregated into one weighted example to keep training small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, when

from earlytally.models.regression import fit_logistic_regression, smoothed_log_odds
from earlytally.plans.calendar import Calendar, each_place
from earlytally.plans.histories import (
    NO_BALLOT,
    VOTE_MARKS,
    count_marks,
    mark_at,
    build_ongoing_histories,
    voted_at,
)
from earlytally.plans.voters import get_master_records
from earlytally.rules import STANDARD_RULES
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables

_HISTORY_COLUMNS = ("history", "ongoing_history")
_RECORD_MARKS = VOTE_MARKS + "N"


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each ongoing mail voter is to return their ballot.

    Use it to prioritize reminders for the voters least likely to return a ballot unprompted.
    """
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    return predict_returns(ballots, voters, Calendar.of(elections))


def predict_returns(
    ballots: DataFrame, voters: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return `voted` and its `probability` for each id on the latest election's ongoing list."""
    histories = build_ongoing_histories(ballots, calendar)
    voter_histories = histories.join(
        _get_party_codes(voters), "identification_number", "left"
    )
    num_votes = count_marks(_prior_history(), VOTE_MARKS)
    num_records = count_marks(_prior_history(), _RECORD_MARKS)
    features = [smoothed_log_odds(num_votes, num_records), *_one_hot_party_codes()]
    is_on_ongoing_list = mark_at("ongoing_history", col("place")) != NO_BALLOT
    return _train_and_score(
        voter_histories,
        calendar,
        features,
        (num_votes + 1) / (num_records + 2),
        is_on_ongoing_list,
    )


def early_vote_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every registered voter's probability of voting early, even with no ballot history."""
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    return predict_early_votes(ballots, voters, Calendar.of(elections))


def predict_early_votes(
    ballots: DataFrame, voters: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return `voted` and its `probability` in the latest election for each state id."""
    voter_histories = (
        _get_party_codes(voters)
        .join(
            build_ongoing_histories(ballots, calendar), "identification_number", "left"
        )
        .fillna(dict.fromkeys(_HISTORY_COLUMNS, NO_BALLOT * calendar.size))
    )
    num_votes = count_marks(_prior_history(), VOTE_MARKS)
    num_elections = length(_prior_history())
    features = [
        smoothed_log_odds(num_votes, num_elections),
        count_marks(_prior_history("ongoing_history"), _RECORD_MARKS) > 0,
        *_one_hot_party_codes(),
    ]
    scored = _train_and_score(
        voter_histories,
        calendar,
        features,
        (num_votes + 1) / (num_elections + 2),
        lit(True),
    )
    return scored.withColumnRenamed("identification_number", "state_file_id")


def _train_and_score(
    voter_histories: DataFrame,
    calendar: Calendar,
    features: Sequence[Column],
    fallback: Column,
    is_eligible: Column,
) -> DataFrame:
    """Train on earlier elections and score the latest one.

    Column arguments can reference the index of the target election as `place`.
    """
    voter_histories = materialize(voter_histories)
    voted = voted_at("history", col("place"))
    examples = (
        voter_histories.groupBy(*_HISTORY_COLUMNS, "code")
        .count()
        .withColumn("place", each_place(1, calendar.last - 1))
        .filter(is_eligible)
    )
    probability = fit_logistic_regression(
        examples, features, voted, col("count"), fallback
    )
    return (
        voter_histories.withColumn("place", lit(calendar.last))
        .filter(is_eligible)
        .select(
            "identification_number",
            voted.alias("voted"),
            probability.alias("probability"),
        )
    )


def _prior_history(history_col: str = "history") -> Column:
    """Return the history before the target election. Features must use only this to avoid leakage."""
    return left(history_col, "place")


def _get_party_codes(voters: DataFrame) -> DataFrame:
    party_code = col("likely_party")
    return get_master_records(voters).select(
        col("state_file_id").alias("identification_number"),
        when(party_code.isin(*STANDARD_RULES.party_codes), party_code).alias("code"),
    )


def _one_hot_party_codes() -> list[Column]:
    return [col("code").eqNullSafe(code) for code in STANDARD_RULES.decided_codes]
