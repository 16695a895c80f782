"""Change log replay for the ballot list and the voter file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from earlytally.functions.changes import is_delete, latest_first
from earlytally.functions.voters import support_score
from earlytally.operators.ranking import first_per_key


def drop_deleted(latest_changes: DataFrame) -> DataFrame:
    """Drop the records whose latest change is a delete."""
    return latest_changes.filter(~is_delete())


def replay_ballot_changes(
    changes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the ballot list from its change log, regardless of delivery order."""
    return drop_deleted(
        first_per_key(changes, ["record_id", *extra_keys], latest_first())
    )


def clean_voter_updates(updates: DataFrame) -> DataFrame:
    """Drop updates without a state id and replace NaN support scores with null."""
    return updates.filter(isnotnull("state_file_id")).withColumn(
        "dem_support", support_score()
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each voter, including deletes."""
    return first_per_key(
        clean_voter_updates(updates), ["state_file_id"], latest_first("update_id")
    )
