"""Build the stored voter file and upsert changes into it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from earlytally.functions.changes import latest_first
from earlytally.operators.ranking import get_superseding_rows
from earlytally.plans.changes import drop_deleted, clean_voter_updates
from earlytally.plans.voters import get_master_records
from earlytally.schemas import (
    LONG,
    TEXT,
    VOTER_UPDATES_SCHEMA,
    VOTERS_SCHEMA,
    extend,
    schema_of,
)
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import read_table, read_tables
from earlytally.storage.tables import KeyedTable, Table

MASTER_SCHEMA = extend(VOTERS_SCHEMA, schema_of(source_rows=LONG, party=TEXT))


def voter_master(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the voter file deduplicated by state id, so that joins to it cannot inflate counts.

    `source_rows` is the number of input rows with that id. Returns the stored table.
    """
    voters = read_table(spark, data_dir, "voters")
    row_counts = voters.groupBy("state_file_id").agg(count("*").alias("source_rows"))
    table = Table(
        spark, resolve_output_dir(spark, out_dir, "voter-master"), MASTER_SCHEMA
    )
    table.replace(get_master_records(voters).join(row_counts, "state_file_id"))
    return table.read()


def upsert_voter_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply registrations, address changes, new scores and deletes to the stored voter file.

    Updates with no voter id are quarantined in ``updates_without_id``. Returns the stored file,
    with the `last_update_id` that produced each row.
    """
    voters, updates = read_tables(spark, data_dir, "voters", "voter_updates")
    return merge_voter_updates(
        voters, updates, resolve_output_dir(spark, out_dir, "voter-file")
    )


def merge_voter_updates(
    voters: DataFrame, updates: DataFrame, out_dir: str, *, dated: bool = False
) -> DataFrame:
    """Merge updates into the voter file in `out_dir` and return the result.

    `voters` is read only on the first run. Set `dated` if every update has a `changed_at`. Master
    records have none and are then always superseded, so they are neither looked up nor clustered
    for lookups.
    """
    spark = voters.sparkSession
    table = open_voter_file(voters, f"{out_dir}/voters", for_lookups=not dated)
    quarantine = KeyedTable(
        spark, f"{out_dir}/updates_without_id", VOTER_UPDATES_SCHEMA, ["update_id"]
    )
    if not updates.isEmpty():
        table.append(get_newer_updates(table, updates, dated=dated))
        quarantine.append(updates.filter(isnull("state_file_id")).distinct())
    return drop_deleted(table.read()).selectExpr(
        *VOTERS_SCHEMA.names, "update_id AS last_update_id"
    )


def open_voter_file(
    voters: DataFrame, path: str, *, for_lookups: bool = True
) -> KeyedTable:
    """Open the table of each voter's latest update, seeding it with the master records if new.

    Deletes are kept as tombstones, so a late-arriving older update cannot restore a voter.
    `for_lookups` range-partitions the master records by id, at the cost of an extra shuffle.
    """
    table = KeyedTable(
        voters.sparkSession, path, VOTER_UPDATES_SCHEMA, ["state_file_id"]
    )
    if not table.exists():
        null_update_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in VOTER_UPDATES_SCHEMA
            if f not in VOTERS_SCHEMA
        }
        write = table.replace if for_lookups else table.append
        write(get_master_records(voters).withColumns(null_update_cols))
    return table


def get_newer_updates(
    table: KeyedTable, updates: DataFrame, *, dated: bool = False
) -> DataFrame:
    """Return each voter's latest update, if it is newer than the stored row.

    `dated` updates can be superseded only by stored rows that also have a `changed_at`.
    """
    valid_updates = clean_voter_updates(updates)
    # Version 1 contains only master records. Filter on it too, because Spark can skip files on a
    # numeric column but not on a local timestamp.
    is_dated_update = (col("_version") > 1) & isnotnull("changed_at")
    existing = table.rows_for(valid_updates, among=is_dated_update if dated else None)
    return get_superseding_rows(
        valid_updates, existing, table.keys, latest_first("update_id")
    )
