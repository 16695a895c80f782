"""Voter histories, encoded as strings with one character (mark) per calendar election."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char,
    collect_list,
    length,
    lit,
    overlay,
    repeat,
    struct,
    substring,
    translate,
    when,
)

from earlytally.functions.ballots import (
    channel,
    has_id,
    is_ongoing,
    is_voted,
    resolution_rank,
)
from earlytally.plans.ballots import (
    VOTER_KEY,
    without_location,
    kept_records,
    filter_live_records,
)
from earlytally.plans.calendar import Calendar

# Maps each history mark to the participation state it encodes.
STATE_BY_MARK = {"M": "Mail", "P": "InPerson", "N": "NotVoted", "-": "NoBallot"}
NO_BALLOT = "-"
VOTE_MARKS = "MP"


def build_voter_histories(ballots: DataFrame, calendar: Calendar) -> DataFrame:
    """Build one row per voter id that has a live record in a calendar election.

    `history` holds one mark from `STATE_BY_MARK` per election.
    """
    # Pack rank and mark into one integer so Spark can use a hash aggregate instead of a sort.
    mark_code = F.min(resolution_rank() * 256 + F.ascii(_history_mark())) % 256
    records = calendar.placed(filter_live_records(ballots).filter(has_id()))
    marks = records.groupBy(*VOTER_KEY, "place").agg(char(mark_code).alias("history"))
    return _encode_histories(marks, calendar, "history")


def build_ongoing_histories(ballots: DataFrame, calendar: Calendar) -> DataFrame:
    """Like `build_voter_histories`, plus an `ongoing_history` for ongoing mail list ballots only."""
    records = calendar.placed(without_location(ballots).filter(has_id()))
    marks = kept_records(records, [*VOTER_KEY, "place"]).withColumns(
        {
            "history": _history_mark(),
            "ongoing_history": when(is_ongoing(), _history_mark()).otherwise(NO_BALLOT),
        }
    )
    return _encode_histories(marks, calendar, "history", "ongoing_history")


def _history_mark() -> Column:
    return when(~is_voted(), "N").when(channel() == "Mail", "M").otherwise("P")


def _encode_histories(
    marks: DataFrame, calendar: Calendar, *history_cols: str
) -> DataFrame:
    """Encode each voter's marks (at most one per election) as strings, filling gaps with `NO_BALLOT`."""

    def encode_history(name: str) -> Column:
        empty_history = repeat(lit(NO_BALLOT), calendar.size)
        return aggregate(
            "marks",
            empty_history,
            lambda acc, mark: overlay(acc, mark[name], mark["place"] + 1),
        )

    voter_marks = marks.groupBy(*VOTER_KEY).agg(
        collect_list(struct("place", *history_cols)).alias("marks")
    )
    return voter_marks.select(
        *VOTER_KEY, *[encode_history(name).alias(name) for name in history_cols]
    )


def mark_at(history: Column | str, index: Column | int) -> Column:
    """Return the mark for the election at the 0-based calendar `index`."""
    return substring(history, index + 1, 1)


def count_marks(history: Column | str, marks: str) -> Column:
    """Count the elections in a history that have any of the given marks."""
    return (length(history) - length(translate(history, marks, ""))).cast("long")


def voted_at(history: Column | str, index: Column | int) -> Column:
    """Return whether the history shows a vote in the election at `index`."""
    return mark_at(history, index).isin(*VOTE_MARKS)
