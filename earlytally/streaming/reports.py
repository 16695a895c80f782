"""Reports maintained incrementally from the change logs.

Each batch recounts only the affected voters: their previous contribution is subtracted from the
stored totals and their new contribution is added. To support this, ballot records are stored
twice, sorted by record and by voter, so that neither lookup needs a full scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from earlytally.functions.ballots import has_election_name
from earlytally.functions.changes import latest_first
from earlytally.loading.ballot_list import open_ballot_records
from earlytally.loading.voter_file import open_voter_file
from earlytally.operators.joins import upsert_rows
from earlytally.operators.measures import roll_up, sum_columns
from earlytally.operators.parallel import run_concurrently
from earlytally.operators.ranking import get_superseding_rows
from earlytally.plans.ballots import VOTER_KEY, ignoring_precinct, kept_records
from earlytally.plans.changes import drop_deleted, clean_voter_updates
from earlytally.plans.elections import (
    get_election_activity,
    get_active_election,
    filter_by_election,
)
from earlytally.plans.tally import join_profiles, diff_tallies, build_voter_profiles
from earlytally.reports.precincts import (
    COUNT_COLUMNS,
    COUNTY_SCHEMA,
    PRECINCT_SCHEMA,
    count_precincts,
    sum_counties,
)
from earlytally.schemas import BALLOT_CHANGES_SCHEMA, LONG, TEXT, extend, schema_of
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import read_table, stream_table
from earlytally.storage.tables import KeyedTable, Table
from earlytally.streaming.batches import MicroBatch, run_stream
from earlytally.streaming.lookups import load_pinned_crosswalk, open_pinned_profiles


class _BallotRecords:
    """The latest change for each ballot record, indexed by record and by voter."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.by_record = open_ballot_records(spark, f"{out_dir}/records")
        keys = [*VOTER_KEY, "record_id"]
        self.by_voter = KeyedTable(
            spark, f"{out_dir}/records_by_voter", BALLOT_CHANGES_SCHEMA, keys
        )

    def news(
        self, incoming: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        """Return the changes newer than the stored ones, keyed by record and keyed by voter.

        A record that moves to another voter id produces a delete for its previous voter.
        """
        keys = self.by_record.keys
        existing = batch.fetch(self.by_record, incoming, keys)
        changes = batch.stage(
            get_superseding_rows(incoming, existing, keys, latest_first())
        )
        tombstones = existing.join(changes, list(keys), "left_semi").withColumn(
            "op", lit("D")
        )
        return changes, upsert_rows(tombstones, changes, self.by_voter.keys)

    def store(
        self, changes: DataFrame, changes_by_voter: DataFrame, batch: MicroBatch
    ) -> None:
        """Persist the result of `news`, writing its source table last so that replays are safe."""
        self.by_voter.append(changes_by_voter, batch.number)
        self.by_record.append(changes, batch.number)


def stream_precinct_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the stored precinct report for every election from the change log, and return it.

    When a counted record is deleted, voided or moved, the voter's next-ranked record replaces it.
    """
    out_dir = resolve_output_dir(spark, out_dir, "precinct-stream")
    profiles_table, localities = run_concurrently(
        spark,
        lambda: open_pinned_profiles(spark, data_dir, out_dir),
        lambda: load_pinned_crosswalk(spark, data_dir, out_dir),
    )
    record_store = _BallotRecords(spark, out_dir)
    report_table = _open_totals(spark, f"{out_dir}/report", PRECINCT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        changes, changes_by_voter = record_store.news(batch.rows, batch)
        old_records = batch.fetch(record_store.by_voter, changes_by_voter, VOTER_KEY)
        new_records = upsert_rows(
            old_records, changes_by_voter, record_store.by_voter.keys
        )
        affected_profiles = profiles_table.rows_for(changes_by_voter, VOTER_KEY)
        tally_delta = diff_tallies(
            _tally_records(old_records, affected_profiles),
            _tally_records(new_records, affected_profiles),
        )
        _add_to_totals(report_table, tally_delta, localities, batch)
        record_store.store(changes, changes_by_voter, batch)

    change_stream = stream_table(spark, data_dir, "ballot_changes", files_per_batch)
    run_stream(change_stream, out_dir, process_batch, poll_seconds)
    return _read_nonempty_totals(report_table).selectExpr(
        "election_name AS ElectionName", *PRECINCT_SCHEMA.names
    )


def stream_county_report_two_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the stored county report from the ballot change log and the voter updates.

    A voter's move or new score reclassifies a ballot that has already been counted. Both feeds run
    in a single query, so their batches cannot race each other. Returns the stored report.
    """
    out_dir = resolve_output_dir(spark, out_dir, "county-stream")
    voters_table, localities = run_concurrently(
        spark,
        lambda: open_voter_file(
            read_table(spark, data_dir, "voters"), f"{out_dir}/voters"
        ),
        lambda: load_pinned_crosswalk(spark, data_dir, out_dir),
    )
    record_store = _BallotRecords(spark, out_dir)
    totals_table = _open_totals(spark, f"{out_dir}/totals", COUNTY_SCHEMA)
    active_record_table = Table(
        spark, f"{out_dir}/deciding_record", BALLOT_CHANGES_SCHEMA
    )
    report_table = Table(spark, f"{out_dir}/report", COUNTY_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        is_ballot_change = col("is_ballot_change")
        changes, changes_by_voter = record_store.news(
            batch.rows.filter(is_ballot_change), batch
        )
        # Filters are not pushed down to a batch's scans, so each use of its rows reads both feeds in full.
        incoming_updates = clean_voter_updates(batch.rows.filter(~is_ballot_change))
        incoming_updates = batch.stage(
            incoming_updates.select(*voters_table.schema.names)
        )
        affected_ids = batch.stage(
            changes_by_voter.select(*VOTER_KEY).union(
                incoming_updates.select("state_file_id")
            )
        )
        old_records, old_voters = run_concurrently(
            spark,
            lambda: batch.fetch(record_store.by_voter, affected_ids, VOTER_KEY),
            lambda: batch.fetch(
                voters_table, affected_ids.toDF("state_file_id"), voters_table.keys
            ),
        )
        voter_updates = batch.stage(
            get_superseding_rows(
                incoming_updates,
                old_voters,
                voters_table.keys,
                latest_first("update_id"),
            )
        )
        new_records = upsert_rows(
            old_records, changes_by_voter, record_store.by_voter.keys
        )
        new_voters = upsert_rows(old_voters, voter_updates, voters_table.keys)
        tally_delta = diff_tallies(
            _tally_records(old_records, build_voter_profiles(drop_deleted(old_voters))),
            _tally_records(new_records, build_voter_profiles(drop_deleted(new_voters))),
        )
        active_record = _find_active_election_record(
            active_record_table, record_store.by_record, changes
        )
        run_concurrently(
            spark,
            lambda: _add_to_totals(totals_table, tally_delta, localities, batch),
            lambda: active_record_table.replace(active_record, batch.number),
        )
        run_concurrently(
            spark,
            lambda: record_store.store(changes, changes_by_voter, batch),
            lambda: voters_table.append(voter_updates, batch.number),
        )

        election = get_active_election(
            get_election_activity(active_record_table.read())
        )
        report_table.replace(
            sum_counties(
                filter_by_election(_read_nonempty_totals(totals_table), election)
            ),
            batch.number,
        )

    ballot_feed, voter_feed = (
        stream_table(spark, data_dir, name, files_per_batch).withColumn(
            "is_ballot_change", lit(name == "ballot_changes")
        )
        for name in ("ballot_changes", "voter_updates")
    )
    combined_feed = ballot_feed.unionByName(voter_feed, allowMissingColumns=True)
    run_stream(ignoring_precinct(combined_feed), out_dir, process_batch, poll_seconds)
    return report_table.read().orderBy("CountyName")


def _open_totals(
    spark: SparkSession, path: str, report_schema: StructType
) -> KeyedTable:
    """Open the totals for all elections. `weight` distinguishes all-zero locations from empty ones."""
    schema = extend(schema_of(election_name=TEXT, weight=LONG), report_schema)
    location_columns = [
        name for name in report_schema.names if name not in COUNT_COLUMNS
    ]
    return KeyedTable(spark, path, schema, [*location_columns, "election_name"])


def _read_nonempty_totals(totals_table: KeyedTable) -> DataFrame:
    return totals_table.read().filter("weight > 0")


def _find_active_election_record(
    active_record_table: Table, records_table: KeyedTable, changes: DataFrame
) -> DataFrame:
    """Return the record whose receipt determines the active election after applying `changes`.

    A full scan of the stored records is needed only if the previously selected record changed.
    """
    candidates = active_record_table.read()
    if not candidates.join(changes, "record_id").isEmpty():
        candidates = records_table.read()
    eligible = drop_deleted(
        upsert_rows(candidates, changes, records_table.keys)
    ).filter(has_election_name())
    sort_order = [desc_nulls_last("ballot_receipt_date"), "election_name", "record_id"]
    return eligible.orderBy(*sort_order).limit(1)


def _tally_records(records: DataFrame, profiles: DataFrame) -> DataFrame:
    return join_profiles(
        kept_records(drop_deleted(records)), profiles, ["election_name"]
    )


def _add_to_totals(
    totals_table: KeyedTable,
    tally_delta: DataFrame,
    localities: DataFrame,
    batch: MicroBatch,
) -> None:
    precinct_deltas = count_precincts(
        tally_delta, localities, ["election_name"], *sum_columns(["weight"])
    )
    entries = precinct_deltas.select(*totals_table.schema.names)
    if totals_table.exists():
        entries = batch.stage(entries)
        entries = entries.unionByName(totals_table.rows_for(entries))
    totals_table.append(
        roll_up(entries, totals_table.keys, [*COUNT_COLUMNS, "weight"]), batch.number
    )
