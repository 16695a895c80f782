"""Streaming ingestion of export lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from earlytally.loading.exports import (
    QUARANTINED_OUTCOMES,
    SKIPPED_OUTCOMES,
    ExportTables,
    classify_lines,
)
from earlytally.operators.measures import sum_columns
from earlytally.operators.parallel import run_concurrently
from earlytally.schemas import LONG, TIMESTAMP_NTZ, TEXT, schema_of
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import stream_table
from earlytally.storage.tables import Table
from earlytally.streaming.batches import MicroBatch, run_stream

# Maps each count column in the load log to the outcomes it includes.
_OUTCOME_GROUPS = {
    "loaded": ("loaded",),
    "quarantined": QUARANTINED_OUTCOMES,
    "skipped": SKIPPED_OUTCOMES,
}
LOG_SCHEMA = schema_of(
    file_name=TEXT, **dict.fromkeys(_OUTCOME_GROUPS, LONG), last_receipt=TIMESTAMP_NTZ
)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load each export line exactly once into the ballot table or the quarantine table.

    Returns the load log, with counts of loaded, quarantined and skipped lines per export file.
    """
    out_dir = resolve_output_dir(spark, out_dir, "export-stream")
    tables = ExportTables(spark, out_dir)
    load_log = Table(spark, f"{out_dir}/load_log", LOG_SCHEMA)

    def load_batch(batch: MicroBatch) -> None:
        classified = batch.stage(classify_lines(batch.rows))
        writes = [
            *tables.shares(classified),
            (load_log, _build_log_entries(classified)),
        ]
        run_concurrently(
            spark, *[partial(table.append, df, batch.number) for table, df in writes]
        )

    stream = stream_table(spark, data_dir, "ballot_lines", files_per_batch)
    run_stream(stream, out_dir, load_batch, poll_seconds)
    entries_by_file = load_log.read().groupBy("file_name")
    return entries_by_file.agg(
        *sum_columns(_OUTCOME_GROUPS), F.max("last_receipt").alias("last_receipt")
    )


def _build_log_entries(classified: DataFrame) -> DataFrame:
    counts = [
        count_if(col("outcome").isin(*outcomes)).alias(name)
        for name, outcomes in _OUTCOME_GROUPS.items()
    ]
    last_receipt = F.max("ballot_receipt_date").alias("last_receipt")
    return classified.groupBy("file_name").agg(*counts, last_receipt)
