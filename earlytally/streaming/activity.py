"""Hourly metrics on the changes that election offices make to the ballot list."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earlytally.functions.changes import is_delete
from earlytally.functions.dates import hour_start
from earlytally.operators.measures import roll_up
from earlytally.schemas import LONG, TIMESTAMP_NTZ, TEXT, schema_of
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import stream_table
from earlytally.storage.tables import KeyedTable
from earlytally.streaming.batches import MicroBatch, run_stream

LATE_THRESHOLD = timedelta(hours=24)

_HOURLY_KEY = ("locality_name", "hour_start")
_COUNT_COLUMNS = ("inserts", "updates", "deletes", "late")
HOURLY_ACTIVITY_SCHEMA = schema_of(
    locality_name=TEXT, hour_start=TIMESTAMP_NTZ, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count each office's inserts, updates and deletes per hour, and return the stored counts.

    Changes are deduplicated by ID and bucketed by event time, however late they arrive. Spark's
    state store holds the seen IDs and running counts; each micro-batch upserts the changed hours.
    """
    out_dir = resolve_output_dir(spark, out_dir, "activity-stream")
    hourly_table = KeyedTable(
        spark, f"{out_dir}/hours", HOURLY_ACTIVITY_SCHEMA, _HOURLY_KEY
    )

    def upsert_batch(batch: MicroBatch) -> None:
        # Stage even an already committed batch, because state only advances when it is evaluated.
        hourly_table.append(batch.stage(batch.rows), batch.number)

    changes = stream_table(spark, data_dir, "ballot_changes", files_per_batch)
    counts = roll_up(
        _to_hourly_increments(changes).dropDuplicates(["change_id"]),
        _HOURLY_KEY,
        _COUNT_COLUMNS,
    )
    run_stream(counts, out_dir, upsert_batch, poll_seconds)
    return hourly_table.read()


def _to_hourly_increments(changes: DataFrame) -> DataFrame:
    """Map each change to its hour bucket and its increment for each count column."""
    is_insert = col("op") == "I"
    is_late = col("arrived_at") > col("changed_at") + lit(LATE_THRESHOLD)
    flags = (is_insert, ~is_insert & ~is_delete(), is_delete(), is_late)
    return changes.select(
        "change_id",
        "locality_name",
        hour_start(col("changed_at")).alias("hour_start"),
        *[
            flag.cast(LONG).alias(name)
            for name, flag in zip(_COUNT_COLUMNS, flags, strict=True)
        ],
    )
