"""Tests for the loading jobs: persisted output, idempotency and recovery after interruption."""

import json
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from earlytally.analysis.reminders import outstanding_voter_list
from earlytally.catalog import JOBS
from earlytally.definitions import load_definition
from earlytally.loading.ballot_list import merge_ballot_changes
from earlytally.loading.exports import ExportTables, classify_lines, load_ballot_export
from earlytally.loading.stored_report import incremental_precinct_refresh
from earlytally.loading.validation import REVIEW_SCHEMA, validate_inputs
from earlytally.loading.voter_file import upsert_voter_file
from earlytally.schemas import BALLOTS_SCHEMA, VOTER_UPDATES_SCHEMA
from earlytally.sources.folder import read_table
from earlytally.storage.tables import KeyedTable, Table
from tests.compare import assert_matches_definition, assert_same_rows, query
from tests.made_up import generate_edge_case_tables, write_tables
from tests.stops import stopped_at

NULL_FIELDS = (None,) * 7
LONG_NAME = 'say ""again"", ' * 20_000

# Synthetic export lines, most of them intentionally malformed.
EXPECTED_BY_LINE = {
    "": ("blank", NULL_FIELDS),
    "\ufeff\r": ("blank", NULL_FIELDS),
    " ": ("bad_fields", NULL_FIELDS),
    "\ufeffIDENTIFICATION_NUMBER,x": ("header", NULL_FIELDS),
    ',"",,,,,\r': ("loaded", NULL_FIELDS),
    ',,,,,,"': ("bad_fields", NULL_FIELDS),
    ',,,,,,"a""': ("bad_fields", NULL_FIELDS),
    '"a" ,,,,,,': ("bad_fields", NULL_FIELDS),
    ",,,,,,,": ("bad_fields", NULL_FIELDS),
    ",,,0000-01-01,,,": ("bad_date", NULL_FIELDS),
    ",,,2023-04-31,,,": ("bad_date", NULL_FIELDS),
    ",,,2023-04-01T10:00:00,,,": ("bad_date", NULL_FIELDS),
    ",,, 2023-04-01,,,": ("bad_date", NULL_FIELDS),
    '07,"a,b", "c",2024-02-29,tRUE,"""",\\\r\r': (
        "loaded",
        ("07", "a,b", ' "c"', datetime(2024, 2, 29), "True", '"', "\\\r"),
    ),
    f',,,"2026-03-08 02:30:00",0,,"{LONG_NAME}"': (
        "loaded",
        (
            None,
            None,
            None,
            datetime(2026, 3, 8, 2, 30),
            "False",
            None,
            'say "again", ' * 20_000,
        ),
    ),
}


def test_lines_are_parsed_strictly(spark, tmp_path):
    write_tables(
        tmp_path,
        ballot_lines=[(n, "f.csv", text) for n, text in enumerate(EXPECTED_BY_LINE)],
    )
    rows = classify_lines(read_table(spark, str(tmp_path), "ballot_lines")).collect()
    assert {
        r.line_text: (r.outcome, tuple(r[n] for n in BALLOTS_SCHEMA.names))
        for r in rows
    } == EXPECTED_BY_LINE


def test_malformed_lines_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    load_ballot_export(spark, odd_dir, out_dir=tmp_path)
    rejected_sql = f"""
        SELECT line_id, file_name, line_text, outcome
        FROM ballot_lines JOIN ({load_definition("load_ballot_export")}) USING (line_id)
        WHERE outcome LIKE 'bad%'
    """
    quarantine = ExportTables(spark, str(tmp_path)).quarantine
    assert_same_rows(quarantine.read().collect(), query(odd_dir, rejected_sql))


@pytest.mark.parametrize(
    ("name", "stop"),
    [
        ("load_ballot_export", "quarantine/"),
        ("voter_master", "000001-"),
        ("replace_elections_from_snapshot", "000002-"),
        ("merge_ballot_changes", "000002-"),
        ("upsert_voter_file", "000002-"),
        ("ballot_status_history", "000001-"),
    ],
)
def test_job_recovers_from_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, name, stop
):
    with stopped_at(stop):
        JOBS[name](spark, odd_dir, out_dir=tmp_path)
    for _ in range(2):
        assert_matches_definition(
            JOBS[name](spark, odd_dir, out_dir=tmp_path), name, odd_dir
        )


def test_merge_applies_new_changes_and_skips_completed_batches(spark, tmp_path):
    changes = generate_edge_case_tables(seed=5)["ballot_changes"]
    batch_ends = [datetime(2026, 3, 10), datetime(2026, 4, 1), datetime(2026, 4, 20)]
    for cutoff in (datetime(2026, 3, 20), datetime.max):
        arrived_changes = [change for change in changes if change[4] < cutoff]
        data_dir = write_tables(
            tmp_path / f"until-{cutoff.year}", ballot_changes=arrived_changes
        )
        merged = merge_ballot_changes(
            spark, data_dir, out_dir=tmp_path / "out", batch_ends=batch_ends
        )
        assert_matches_definition(merged, "merge_ballot_changes", data_dir)
    assert len(list((tmp_path / "out").glob("*batch*"))) == len(batch_ends)


def test_updates_without_id_are_quarantined_once(spark, tmp_path):
    # Synthetic test record.
    null_id_update = (7, "U", datetime(2026, 3, 1), None, 1, "Alder", "P1", "sd", 1.0)
    data_dir = write_tables(
        tmp_path / "data", voters=[], voter_updates=[null_id_update] * 2
    )
    for _ in range(2):
        assert upsert_voter_file(spark, data_dir, out_dir=tmp_path).isEmpty()
    quarantine = KeyedTable(
        spark, f"{tmp_path}/updates_without_id", VOTER_UPDATES_SCHEMA, ["update_id"]
    )
    assert quarantine.read().collect() == [null_id_update]


def test_stored_report_is_refreshed_to_latest_snapshot(spark, odd_dir, tmp_path):
    first_run = incremental_precinct_refresh(spark, odd_dir, out_dir=tmp_path).collect()
    assert {row.MergeAction for row in first_run} == {
        "insert",
        "update",
        "delete",
        "unchanged",
    }
    second_run = incremental_precinct_refresh(
        spark, odd_dir, out_dir=tmp_path
    ).collect()
    retained_rows = [row for row in first_run if row.MergeAction != "delete"]
    assert_same_rows(
        second_run, [(*row[:2], "unchanged", *row[3:]) for row in retained_rows]
    )


def test_invalid_rows_are_stored_with_failed_rule(spark, example_dir, tmp_path):
    counts = validate_inputs(spark, example_dir, out_dir=tmp_path).collect()
    review_rows = Table(spark, str(tmp_path), REVIEW_SCHEMA).read().collect()
    stored_counts = Counter()
    for row in review_rows:
        stored_counts[row.table_name, row.rule_name] += row.failed_rows
    assert stored_counts == Counter(
        {(row.table_name, row.rule_name): row.failed_rows for row in counts}
    )
    (record,) = (
        json.loads(row.record) for row in review_rows if row.rule_name == "no_status"
    )
    assert (record["identification_number"], record["ballot_status"]) == ("v09", None)


def test_each_county_has_one_sorted_reminder_list(
    spark, medium_dir, tmp_path, heavy_keys
):
    outstanding_voters = outstanding_voter_list(
        spark, medium_dir, out_dir=tmp_path
    ).collect()
    county_counts = Counter(row.county_name for row in outstanding_voters)
    for partition_dir in tmp_path.glob("*/folder=*"):
        part_files = sorted(partition_dir.glob("*.parquet"))
        rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        (county,) = {row["county_name"] for row in rows}
        assert [row["list_no"] for row in rows] == list(
            range(1, county_counts.pop(county) + 1)
        )
    assert not county_counts
