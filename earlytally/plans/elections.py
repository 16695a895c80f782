"""Selection of the active election."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, lit

from earlytally.functions.ballots import has_election_name
from earlytally.operators.ranking import first_per_key
from earlytally.scratch import stage


class NoElectionError(ValueError):
    """Raised when the ballot list contains no election, or not the requested one."""

    def __init__(self, message: str = "no row of the ballot list names an election"):
        super().__init__(message)


def get_election_activity(
    ballots: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each election's latest receipt date as `last_receipt`, regardless of ballot status."""
    return (
        ballots.filter(has_election_name())
        .groupBy(*extra_keys, "election_name")
        .agg(F.max("ballot_receipt_date").alias("last_receipt"))
    )


def get_active_election(activity: DataFrame) -> str | None:
    """Return the election with the latest receipt date. Nulls sort last; ties break by name."""
    top_row = activity.orderBy(*_active_election_order()).first()
    return None if top_row is None else top_row["election_name"]


def resolve_election(ballots: DataFrame, election: str | None = None) -> str:
    """Return the requested election, or the active one if none is given.

    An unknown name raises `NoElectionError`, so that a typo cannot publish an all-zero report.
    """
    if election is None:
        election = get_active_election(get_election_activity(ballots))
        if election is None:
            raise NoElectionError
    elif filter_by_election(ballots, election).isEmpty():
        raise NoElectionError(
            f"no row of the ballot list names the election {election!r}"
        )
    return election


def filter_by_election(df: DataFrame, election: str | None) -> DataFrame:
    """Return the rows of one election. The name is a literal, which allows predicate pushdown."""
    return df.filter(col("election_name") == lit(election))


def get_active_elections(ballot_lists: DataFrame, list_key: str) -> DataFrame:
    """Return the active `election_name` of each ballot list, as identified by `list_key`.

    The result is staged so that Spark knows its size when planning a join back to the lists.
    """
    active = first_per_key(
        get_election_activity(ballot_lists, [list_key]),
        [list_key],
        _active_election_order(),
    )
    return stage(active.select(list_key, "election_name"))


def _active_election_order() -> list[Column]:
    return [desc_nulls_last("last_receipt"), asc("election_name")]
