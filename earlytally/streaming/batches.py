"""Run a stream as a series of micro-batches that are safe to replay.

After a restart, Spark replays the unfinished batch with the same rows and batch number. To get
exactly-once semantics, a handler must pass that number to every table it writes, and must write
a table only after writing everything derived from that table's previous contents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earlytally.scratch import get_scratch_dir, stage
from earlytally.storage.files import HadoopFileSystem
from earlytally.storage.tables import KeyedTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, batch number and scratch directory."""

    rows: DataFrame
    number: int
    scratch: str

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the batch."""
        return stage(df, self.scratch)

    def fetch(
        self, table: KeyedTable, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Stage the table rows whose leading `keys` match `lookup_df`, so they are read only once."""
        return (
            self.stage(table.rows_for(lookup_df, keys))
            if table.exists()
            else table.read()
        )


def run_stream(
    stream: DataFrame,
    out_dir: str,
    handler: Callable[[MicroBatch], None],
    poll_seconds: int | None,
) -> int:
    """Call `handler` on each batch not yet checkpointed in `out_dir` and return the batch count.

    If `poll_seconds` is set, keep polling for new files until the query is stopped.
    """
    spark = stream.sparkSession
    fs, scratch_root = HadoopFileSystem(spark), get_scratch_dir(spark)
    batch_count = 0

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal batch_count
        with fs.staging_folder(scratch_root) as scratch_dir:
            handler(MicroBatch(batch_df, batch_id, scratch_dir))
        batch_count += 1

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start(checkpointLocation=f"{out_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return batch_count
