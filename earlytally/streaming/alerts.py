"""Alerts raised from the change log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from earlytally.functions.ballots import (
    has_id,
    has_receipt,
    has_status,
    is_voted,
    has_election_name,
)
from earlytally.functions.changes import earliest_first, is_delete, is_mail_issued
from earlytally.functions.dates import timestamp_ntz_literal, to_seconds
from earlytally.operators.joins import upsert_rows
from earlytally.operators.parallel import run_concurrently
from earlytally.operators.ranking import first_per_key, get_superseding_rows
from earlytally.operators.skew import left_join_skewed, with_group_aggregates
from earlytally.operators.small import literal_frame
from earlytally.plans.ballots import VOTER_ELECTION_KEY
from earlytally.schemas import BOOLEAN, LONG, TIMESTAMP_NTZ, TEXT, extend, schema_of
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import stream_table
from earlytally.storage.tables import KeyedTable, Table
from earlytally.streaming.batches import MicroBatch, run_stream

RETURN_PERIOD = timedelta(days=21)

_RECORD_SCHEMA = schema_of(
    record_id=LONG, election_name=TEXT, identification_number=TEXT
)
_EVENTS_SCHEMA = extend(
    _RECORD_SCHEMA,
    schema_of(
        change_id=LONG, changed_at=TIMESTAMP_NTZ, issues=BOOLEAN, settles=BOOLEAN
    ),
)
OVERDUE_SCHEMA = extend(
    _RECORD_SCHEMA, schema_of(issued_at=TIMESTAMP_NTZ, due_at=TIMESTAMP_NTZ)
)
_ASSESSMENTS_SCHEMA = extend(OVERDUE_SCHEMA, schema_of(settled=BOOLEAN))
# Stored in seconds because Spark does not push TIMESTAMP_NTZ filters down to Parquet.
_DEADLINES_SCHEMA = schema_of(due_second=LONG, record_id=LONG)

_RETURN_KEY = ("identification_number", "election_name", "record_id")
_RETURNS_SCHEMA = schema_of(
    election_name=TEXT,
    identification_number=TEXT,
    record_id=LONG,
    returned_at=TIMESTAMP_NTZ,
)
SECOND_RETURN_SCHEMA = extend(
    _RETURNS_SCHEMA, schema_of(first_record_id=LONG, first_returned_at=TIMESTAMP_NTZ)
)


def stream_overdue_ballots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise an alert for each mail ballot not returned within three weeks of being issued.

    Uses event time: the current time is the latest change timestamp seen. A late-arriving on-time
    return retracts its alert, while a return after the due date does not. Returns the stored alerts.
    """
    out_dir = resolve_output_dir(spark, out_dir, "overdue-stream")
    events_table = KeyedTable(
        spark, f"{out_dir}/events", _EVENTS_SCHEMA, ["record_id", "change_id"]
    )
    deadlines_table = KeyedTable(
        spark, f"{out_dir}/deadlines", _DEADLINES_SCHEMA, _DEADLINES_SCHEMA.names
    )
    alerts_table = KeyedTable(
        spark, f"{out_dir}/alerts", _ASSESSMENTS_SCHEMA, ["record_id"]
    )
    clock_table = Table(spark, f"{out_dir}/clock", schema_of(now=TIMESTAMP_NTZ))

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.stage(_extract_alert_events(batch.rows))
        event_times = clock_table.read().unionByName(
            batch.rows.select("changed_at"), allowMissingColumns=True
        )
        previous_time, current_time = event_times.selectExpr(
            "max(now)", "max(coalesce(now, changed_at))"
        ).first()
        is_due = col("due_at") < timestamp_ntz_literal(current_time)

        # Records outside this batch can also become overdue as event time advances.
        is_newly_due = col("due_second").between(
            *(
                to_seconds(timestamp_ntz_literal(t))
                for t in (previous_time, current_time)
            )
        )
        expired_deadlines = deadlines_table.read().filter(is_newly_due)
        affected_ids = batch.stage(
            new_events.select("record_id").union(expired_deadlines.select("record_id"))
        )
        existing_events = batch.fetch(events_table, affected_ids, ["record_id"])
        assessed = batch.stage(
            assess_issued_ballots(existing_events.unionByName(new_events))
        )
        pending = assessed.filter(~is_due & ~col("settled"))
        pending = pending.withColumn("due_second", to_seconds(col("due_at")))
        run_concurrently(
            spark,
            lambda: alerts_table.append(assessed.filter(is_due), batch.number),
            lambda: deadlines_table.append(pending, batch.number),
            lambda: events_table.append(new_events, batch.number),
        )
        clock_table.replace(
            literal_frame(
                spark, clock_table.schema, [(timestamp_ntz_literal(current_time),)]
            ),
            batch.number,
        )

    change_stream = stream_table(spark, data_dir, "ballot_changes", files_per_batch)
    run_stream(change_stream, out_dir, process_batch, poll_seconds)
    return alerts_table.read().filter("NOT settled").drop("settled")


def assess_issued_ballots(events: DataFrame) -> DataFrame:
    """Return each issued record with its due date and whether it was `settled` by that date."""
    first_issues = first_per_key(
        events.filter("issues"), ["record_id"], earliest_first()
    ).select(
        *_RECORD_SCHEMA.names,
        col("changed_at").alias("issued_at"),
        (col("changed_at") + lit(RETURN_PERIOD)).alias("due_at"),
    )
    settlements = events.filter("settles").select("record_id", "changed_at")
    return (
        left_join_skewed(first_issues, settlements, ["record_id"])
        .groupBy(*OVERDUE_SCHEMA.names)
        .agg(expr("count_if(changed_at BETWEEN issued_at AND due_at) > 0 AS settled"))
    )


def stream_second_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Raise an alert when a second ballot record is marked returned for a voter and election.

    Deleting or voiding a record later does not retract an alert. Returns the stored alerts.
    """
    out_dir = resolve_output_dir(spark, out_dir, "second-return-stream")
    returns_table = KeyedTable(
        spark, f"{out_dir}/returns", _RETURNS_SCHEMA, _RETURN_KEY
    )
    alerts_table = KeyedTable(
        spark, f"{out_dir}/alerts", SECOND_RETURN_SCHEMA, _RETURN_KEY
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_returns = batch.rows.filter(
            ~is_delete() & has_election_name() & has_id() & is_voted()
        )
        batch_returns = batch_returns.withColumnRenamed("changed_at", "returned_at")
        batch_returns = batch.stage(batch_returns.select(*_RETURNS_SCHEMA.names))
        existing_returns = batch.fetch(returns_table, batch_returns, VOTER_ELECTION_KEY)
        new_returns = batch.stage(
            get_superseding_rows(
                batch_returns, existing_returns, _RETURN_KEY, ["returned_at"]
            )
        )
        alerts_table.append(_rank_returns(existing_returns, new_returns), batch.number)
        returns_table.append(new_returns, batch.number)

    change_stream = stream_table(spark, data_dir, "ballot_changes", files_per_batch)
    run_stream(change_stream, out_dir, process_batch, poll_seconds)
    # A late-arriving change can make an alerted record the first return, which retracts its alert.
    return alerts_table.read().filter("record_id != first_record_id")


def _rank_returns(existing_returns: DataFrame, new_returns: DataFrame) -> DataFrame:
    """Select the returns whose alert may have changed, adding the voter's first return to each.

    A placeholder id appears in nearly every batch, so its existing alerts are recomputed only
    when its first return is new.
    """
    returns = upsert_rows(
        existing_returns.withColumn("is_new", lit(False)),
        new_returns.withColumn("is_new", lit(True)),
        _RETURN_KEY,
    )
    first_return = F.min(struct("returned_at", "record_id", "is_new"))
    return (
        with_group_aggregates(
            returns, VOTER_ELECTION_KEY, first=first_return, records=count("*")
        )
        .filter("records > 1 AND (is_new OR first.is_new)")
        .withColumn("first_record_id", col("first.record_id"))
        .withColumn("first_returned_at", col("first.returned_at"))
    )


def _extract_alert_events(changes: DataFrame) -> DataFrame:
    """Return all issue and settlement events, since a late-arriving issue can move the due date."""
    is_settlement = has_receipt() | has_status("Deleted") | is_delete()
    flagged = changes.withColumns(
        {"issues": is_mail_issued(), "settles": is_settlement}
    )
    return flagged.filter("issues OR settles").select(*_EVENTS_SCHEMA.names).distinct()
