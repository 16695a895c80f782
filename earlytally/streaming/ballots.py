"""Streaming jobs over ballot records, where a more resolved record supersedes a less resolved one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from earlytally.defaults import START_DATE, TODAY
from earlytally.functions.ballots import resolution_order
from earlytally.operators.joins import upsert_rows
from earlytally.operators.measures import roll_up
from earlytally.operators.parallel import run_concurrently
from earlytally.operators.ranking import get_superseding_rows
from earlytally.plans.ballots import (
    VOTER_KEY,
    VOTER_ELECTION_KEY,
    without_location,
    kept_records,
)
from earlytally.plans.elections import (
    get_election_activity,
    get_active_election,
    filter_by_election,
)
from earlytally.plans.tally import join_profiles, diff_tallies
from earlytally.reports.daily import DAILY_SCHEMA, count_days
from earlytally.schemas import (
    BALLOTS_SCHEMA,
    DATE,
    LONG,
    TIMESTAMP_NTZ,
    TEXT,
    schema_of,
)
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import stream_table
from earlytally.storage.tables import KeyedTable, Table
from earlytally.streaming.batches import MicroBatch, run_stream
from earlytally.streaming.lookups import open_pinned_profiles

_ACTIVITY_SCHEMA = schema_of(election_name=TEXT, last_receipt=TIMESTAMP_NTZ)
_VOTES_SCHEMA = schema_of(
    election_name=TEXT, receipt_day=DATE, channel=TEXT, party=TEXT, weight=LONG
)


def stream_resolved_ballots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each voter's most resolved record into a stored table and return its rows."""
    out_dir = resolve_output_dir(spark, out_dir, "resolved-stream")
    ballots_table = _open_deduplicated_ballots(spark, out_dir)

    def upsert_batch(batch: MicroBatch) -> None:
        incoming = batch.stage(kept_records(batch.rows))
        ballots_table.append(
            _get_superseding_records(incoming, ballots_table.rows_for(incoming)),
            batch.number,
        )

    stream = stream_table(spark, data_dir, "ballots", files_per_batch)
    run_stream(stream, out_dir, upsert_batch, poll_seconds)
    return ballots_table.read()


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    start_date: date = START_DATE,
    today: date = TODAY,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the stored daily trend and its running totals, and return it.

    Votes are counted per day for every election, so when the active election changes or a day
    ends, the trend is rebuilt from those counts without rereading the ballots.
    """
    out_dir = resolve_output_dir(spark, out_dir, "daily-stream")
    profiles_table = open_pinned_profiles(spark, data_dir, out_dir)
    ballots_table = _open_deduplicated_ballots(spark, out_dir)
    votes_table = Table(spark, f"{out_dir}/votes", _VOTES_SCHEMA)
    activity_table = Table(spark, f"{out_dir}/activity", _ACTIVITY_SCHEMA)
    trend_table = Table(spark, f"{out_dir}/trend", DAILY_SCHEMA)

    def rebuild_trend() -> None:
        tally = filter_by_election(
            votes_table.read(), get_active_election(activity_table.read())
        )
        trend_table.replace(
            count_days(tally.withColumn("voted", lit(True)), start_date, today)
        )

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.stage(kept_records(without_location(batch.rows)))
        existing = batch.fetch(ballots_table, incoming, ballots_table.keys)
        updates = _get_superseding_records(incoming, existing)
        new_votes = _update_vote_counts(
            votes_table.read(),
            existing,
            upsert_rows(existing, updates, ballots_table.keys),
            profiles_table.rows_for(incoming, VOTER_KEY),
        )
        run_concurrently(
            spark,
            lambda: votes_table.replace(new_votes, batch.number),
            lambda: activity_table.replace(
                _update_activity(activity_table.read(), batch.rows), batch.number
            ),
        )
        run_concurrently(
            spark, lambda: ballots_table.append(updates, batch.number), rebuild_trend
        )

    stream = stream_table(spark, data_dir, "ballots", files_per_batch)
    if not run_stream(stream, out_dir, process_batch, poll_seconds):
        rebuild_trend()
    return trend_table.read().orderBy("ReturnDate")


def _open_deduplicated_ballots(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{out_dir}/kept_records", BALLOTS_SCHEMA, VOTER_ELECTION_KEY
    )


def _get_superseding_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return get_superseding_rows(
        incoming, existing, VOTER_ELECTION_KEY, resolution_order()
    )


def _update_vote_counts(
    votes: DataFrame,
    old_records: DataFrame,
    new_records: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Update the daily vote counts by subtracting the old deduplicated records and adding the new."""
    old_tally, new_tally = (
        join_profiles(records, profiles, ["election_name"])
        for records in (old_records, new_records)
    )
    combined = votes.unionByName(
        diff_tallies(old_tally, new_tally).filter("voted").select(*votes.columns)
    )
    return roll_up(combined, votes.drop("weight").columns, ["weight"]).filter(
        "weight > 0"
    )


def _update_activity(activity: DataFrame, ballots: DataFrame) -> DataFrame:
    combined = activity.unionByName(get_election_activity(ballots))
    return combined.groupBy("election_name").agg(
        F.max("last_receipt").alias("last_receipt")
    )
