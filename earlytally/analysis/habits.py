"""Voter behavior across elections: histories, cohort retention, channel switching and churn."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    length,
    lit,
    regexp_instr,
    reverse,
    split,
    transform,
)

from earlytally.functions.lookup import lookup
from earlytally.operators.measures import weighted_counts
from earlytally.plans.calendar import Calendar, each_place
from earlytally.plans.histories import (
    NO_BALLOT,
    STATE_BY_MARK,
    VOTE_MARKS,
    count_marks,
    mark_at,
    build_ongoing_histories,
    voted_at,
    build_voter_histories,
)
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.sources.folder import read_tables


def voter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one early-voting history per voter across all calendar elections.

    Each character is one election: M for a mail vote, P for an in-person vote, N for a ballot
    that was not voted and - for no ballot.
    """
    ballots, elections = read_tables(spark, data_dir, "ballots", "elections")
    calendar = Calendar.of(elections)
    return add_history_metrics(build_voter_histories(ballots, calendar), calendar)


def add_history_metrics(histories: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the vote count, longest voting streak and last voted election to each history."""
    streaks = split("history", f"[^{VOTE_MARKS}]")
    histories = histories.withColumn(
        "place", calendar.last - _first_vote_index(reverse("history"))
    )
    return calendar.named(histories, "place", "last_voted").select(
        "identification_number",
        "history",
        count_marks("history", VOTE_MARKS).alias("votes"),
        array_max(transform(streaks, length)).cast("long").alias("longest_streak"),
        "last_voted",
    )


def early_voter_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group voters into cohorts by the first election they voted early in, and measure retention.

    This separates growth from new early voters from retention of existing ones.
    """
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    calendar = Calendar.of(elections)
    return compute_cohort_retention(
        count_voting_patterns(ballots, voters, calendar), calendar
    )


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between mail, in-person and no early vote across consecutive elections."""
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    calendar = Calendar.of(elections)
    return count_state_transitions(
        count_voting_patterns(ballots, voters, calendar), calendar
    )


def count_voting_patterns(
    ballots: DataFrame, voters: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count voters per history and party as `weight`. The result is small at any input size."""
    voters = with_registration(
        build_voter_histories(ballots, calendar), get_master_records(voters)
    )
    return voters.groupBy("history", "party").agg(count("*").alias("weight"))


def compute_cohort_retention(patterns: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute retention per cohort, party and election, from the cohort's first election onward."""
    counts = (
        patterns.withColumn("first", _first_vote_index("history"))
        .filter("first >= 0")
        .withColumn("place", each_place(col("first"), calendar.last))
        .withColumn("came", voted_at("history", col("place")))
        .groupBy("first", "party", "place")
        .agg(*weighted_counts({"cohort_size": "true", "voted": "came"}))
        .withColumn("retention", col("voted") / col("cohort_size"))
    )
    named_counts = calendar.named(calendar.named(counts, "first", "cohort"), "place")
    return named_counts.select(
        "cohort", "party", "election_name", "cohort_size", "voted", "retention"
    )


def count_state_transitions(patterns: DataFrame, calendar: Calendar) -> DataFrame:
    """Count voters per election, party and state transition from the previous election.

    Voters with no ballot in either of the two elections are excluded.
    """
    election_index = col("place")
    from_state_window = Window.partitionBy(election_index, "party", "from_state")
    counts = (
        patterns.withColumn("place", each_place(1, calendar.last))
        .groupBy(
            election_index,
            "party",
            lookup(
                mark_at("history", election_index - 1), STATE_BY_MARK, "string"
            ).alias("from_state"),
            lookup(mark_at("history", election_index), STATE_BY_MARK, "string").alias(
                "to_state"
            ),
        )
        .agg(F.sum("weight").alias("voter_count"))
        .filter("from_state != 'NoBallot' OR to_state != 'NoBallot'")
        .withColumn(
            "from_share",
            col("voter_count") / F.sum("voter_count").over(from_state_window),
        )
    )
    return _with_election_name(counts, calendar)


def ongoing_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters who join and leave the ongoing mail list between consecutive elections.

    Only listed voters can be outstanding, so churn shows how comparable the outstanding count is
    across elections.
    """
    ballots, voters, elections = read_tables(
        spark, data_dir, "ballots", "voters", "elections"
    )
    calendar = Calendar.of(elections)
    return count_churn(
        build_ongoing_histories(ballots, calendar), get_master_records(voters), calendar
    )


def count_churn(
    histories: DataFrame, master_records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count list churn per county, party and election after the first.

    Covers voters listed in that election or the previous one. A voter who left the list counts as
    `opted_out` if they have a ballot without the ongoing flag, and `lapsed` if they have no ballot.
    """
    election_index = col("place")
    churn_conditions = {
        "stayed": "was_listed AND is_listed",
        "joined": "NOT was_listed",
        "opted_out": "has_ballot AND NOT is_listed",
        "lapsed": "NOT has_ballot",
    }
    counts = (
        with_registration(histories, master_records)
        .groupBy(
            col("file_county").alias("county_name"),
            "party",
            "history",
            "ongoing_history",
        )
        .count()
        .withColumn("place", each_place(1, calendar.last))
        .withColumns(
            {
                "was_listed": mark_at("ongoing_history", election_index - 1)
                != NO_BALLOT,
                "is_listed": mark_at("ongoing_history", election_index) != NO_BALLOT,
                "has_ballot": mark_at("history", election_index) != NO_BALLOT,
            }
        )
        .filter("was_listed OR is_listed")
        .groupBy(election_index, "county_name", "party")
        .agg(*weighted_counts(churn_conditions, weight="count"))
    )
    return _with_election_name(counts, calendar)


def _first_vote_index(history: Column | str) -> Column:
    """Return the zero-based index of the first vote in a history, or -1 if there is none."""
    return regexp_instr(history, lit(f"[{VOTE_MARKS}]")) - 1


def _with_election_name(counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Replace the election index, `place`, with `election_name` as the first column."""
    return calendar.named(counts, "place").select(
        "election_name", *counts.drop("place").columns
    )
