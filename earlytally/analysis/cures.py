"""Cure tracking for ballots that were returned but not counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from earlytally.functions.ballots import has_id, has_receipt, is_voted
from earlytally.functions.changes import earliest_first, is_delete
from earlytally.operators.ranking import first_per_key
from earlytally.plans.ballots import VOTER_ELECTION_KEY, filter_live_records
from earlytally.plans.changes import replay_ballot_changes
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.scratch import materialize, resolve_output_dir
from earlytally.sources.folder import read_tables
from earlytally.storage.tables import Table


def ballot_cure_cases(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Track every voter whose ballot was returned but not counted, and write the open cases.

    Returns all cases and writes the open ones by county. The lists identify voters, so `out_dir`
    must be outside the published directory.
    """
    cases = track_cure_outcomes(
        *read_tables(spark, data_dir, "ballot_changes", "voters")
    )
    path = resolve_output_dir(spark, out_dir, "cure-lists")
    cure_table = Table(
        spark, path, cases.schema, stored_by="county_name", sorted_by=["setback_at"]
    )
    cases = materialize(cases)
    cure_table.replace(cases.filter("outcome = 'open'"))
    return cases


def track_cure_outcomes(changes: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each voter's first uncounted return per election, with its final `outcome`.

    After replaying all changes, the outcome is 'cured' if that record is voted, 'other_ballot' if
    another one is, 'open' if the voter still has a live record, and 'withdrawn' otherwise.
    """
    voter_keys = list(VOTER_ELECTION_KEY)
    uncounted = filter_live_records(changes).filter(
        ~is_delete() & has_id() & has_receipt() & ~is_voted()
    )
    final_records = filter_live_records(replay_ballot_changes(changes))
    voter_status = final_records.groupBy(*voter_keys).agg(
        bool_or(is_voted()).alias("any_voted")
    )
    record_status = final_records.select(
        "record_id", *voter_keys, is_voted().alias("own_voted")
    )
    outcome = (
        when(col("own_voted"), "cured")
        .when(col("any_voted"), "other_ballot")
        .when(~col("any_voted"), "open")
        .otherwise("withdrawn")
    )
    cases = (
        first_per_key(uncounted, voter_keys, earliest_first())
        .join(voter_status, voter_keys, "left")
        .join(record_status, ["record_id", *voter_keys], "left")
    )
    return with_registration(cases, get_master_records(voters)).select(
        "election_name",
        "identification_number",
        "record_id",
        col("ballot_status").alias("setback_status"),
        col("changed_at").alias("setback_at"),
        outcome.alias("outcome"),
        col("file_county").alias("county_name"),
        "party",
    )
