"""Test that streams match their batch equivalents after each micro-batch and across restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from earlytally.streaming.alerts import stream_overdue_ballots, stream_second_returns
from earlytally.streaming.ballots import stream_daily_report, stream_resolved_ballots
from earlytally.streaming.reports import (
    stream_county_report_two_feeds,
    stream_precinct_report,
)
from earlytally.streaming.snapshots import refresh_on_snapshot
from tests import worked_example
from tests.compare import assert_matches_definition
from tests.made_up import append_file, generate_edge_case_tables, write_tables
from tests.stops import get_file_mtimes, stopped_at
from tests.worked_example import make_march_datetime

STREAM_SOURCE_TABLES = {
    "stream_export_ingest": ["ballot_lines"],
    "stream_resolved_ballots": ["ballots"],
    "stream_daily_report": ["ballots"],
    "stream_precinct_report": ["ballot_changes"],
    "stream_county_report_two_feeds": ["ballot_changes", "voter_updates"],
    "stream_hourly_activity": ["ballot_changes"],
    "stream_overdue_ballots": ["ballot_changes"],
    "stream_second_returns": ["ballot_changes"],
}


@pytest.fixture
def data(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def make_change_record(
    change_id,
    record_id,
    op,
    changed_at,
    status,
    received_at=None,
    voter_id="v01",
    precinct="P1",
) -> tuple:
    return (
        change_id,
        record_id,
        op,
        changed_at,
        changed_at,
        voter_id,
        "Spring",
        status,
        received_at,
        "True",
        "X",
        precinct,
    )


def test_precinct_report_falls_back_to_next_ranked_record_and_drops_empty_precincts(
    spark, data, out
):
    write_tables(data, voters=[], localities=[])

    def process_changes(*changes):
        append_file(data, "ballot_changes", changes)
        report_df = stream_precinct_report(spark, str(data), out_dir=out)
        return [
            tuple(row)
            for row in report_df.select("PrecinctName", "VotedCount").collect()
        ]

    issued = make_change_record(
        1, 1, "I", make_march_datetime(1), "Issued", precinct="old"
    )
    marked = make_change_record(
        2,
        2,
        "I",
        make_march_datetime(2),
        "Marked",
        make_march_datetime(2),
        precinct="new",
    )
    assert process_changes(issued, marked) == [("new", 1)]
    assert process_changes(
        make_change_record(3, 2, "D", make_march_datetime(3), "Marked")
    ) == [("old", 0)]
    assert (
        process_changes(
            make_change_record(4, 1, "U", make_march_datetime(4), "Deleted"), marked
        )
        == []
    )


def test_delete_retracts_count_from_original_precinct_after_voter_moves(
    spark, data, out
):
    def process_change(voter_precinct: str, change: tuple):
        write_tables(
            data, voters=[("v01", 1, "Alder", voter_precinct, "sd", 1.0)], localities=[]
        )
        append_file(data, "ballot_changes", [change])
        return stream_precinct_report(spark, str(data), out_dir=out)

    assert (
        process_change(
            "P1", make_change_record(1, 1, "I", make_march_datetime(1), "Issued")
        ).count()
        == 1
    )
    assert process_change(
        "P2", make_change_record(2, 1, "D", make_march_datetime(2), "Issued")
    ).isEmpty()


def test_each_feed_updates_county_report_independently(spark, data, out):
    write_tables(
        data,
        voters=[("v01", 1, "Alder", "P1", "sd", 1.0)],
        localities=[("X", "Office")],
    )
    (data / "voter_updates.parquet").mkdir()

    def process_changes(feed: str, *rows):
        append_file(data, feed, rows)
        report_df = stream_county_report_two_feeds(spark, str(data), out_dir=out)
        return report_df.select("CountyName", "DemVotedCount", "VotedCount").collect()

    spring_insert = make_change_record(
        1, 1, "I", make_march_datetime(1), "Marked", make_march_datetime(1)
    )
    summer_insert = (
        2,
        2,
        "I",
        make_march_datetime(2),
        make_march_datetime(2),
        "v02",
        "Summer",
        "Deleted",
        make_march_datetime(2),
        None,
        None,
        None,
    )
    assert process_changes("ballot_changes", spring_insert, summer_insert) == []
    deletion = make_change_record(3, 2, "D", make_march_datetime(3), "Deleted")
    assert process_changes("ballot_changes", deletion) == [("Alder", 1, 1)]
    moved_voter = ("v01", 1, "Birch", "P1", "sr", 1.0)
    assert process_changes(
        "voter_updates", (1, "U", make_march_datetime(4), *moved_voter)
    ) == [("Birch", 0, 1)]
    assert process_changes(
        "voter_updates", (2, "D", make_march_datetime(5), *moved_voter)
    ) == [("Office", 0, 1)]


def test_overdue_alert_fires_after_deadline_and_is_retracted_by_late_data(
    spark, data, out
):
    def process_changes(*changes):
        append_file(data, "ballot_changes", changes)
        alerts_df = stream_overdue_ballots(spark, str(data), out_dir=out)
        return sorted(row.record_id for row in alerts_df.collect())

    issued_changes = [
        make_change_record(record_id, record_id, "I", make_march_datetime(1), "Issued")
        for record_id in (1, 2)
    ]
    assert (
        process_changes(
            *issued_changes,
            make_change_record(3, 3, "I", make_march_datetime(22), "Late")
        )
        == []
    )
    assert process_changes(
        make_change_record(4, 3, "U", make_march_datetime(22, 0, 1), "Late")
    ) == [1, 2]
    return_at_deadline = make_change_record(
        5, 1, "U", make_march_datetime(22), "Marked", make_march_datetime(22)
    )
    assert process_changes(
        return_at_deadline,
        make_change_record(
            6, 2, "U", make_march_datetime(23), "Marked", make_march_datetime(20)
        ),
    ) == [2]


def test_late_arriving_change_reassigns_first_return(spark, data, out):
    def process_changes(*changes):
        append_file(data, "ballot_changes", changes)
        alerts_df = stream_second_returns(spark, str(data), out_dir=out)
        return sorted(
            (row.record_id, row.first_record_id) for row in alerts_df.collect()
        )

    returns = [
        make_change_record(
            n, n, "U", make_march_datetime(10 + n), "Marked", make_march_datetime(9)
        )
        for n in (1, 2, 3)
    ]
    assert process_changes(*returns) == [(2, 1), (3, 1)]
    assert process_changes(
        make_change_record(
            4, 2, "U", make_march_datetime(9), "Marked", make_march_datetime(9)
        )
    ) == [(1, 2), (3, 2)]


def test_daily_report_adds_day_when_date_advances_without_new_records(
    spark, example_dir, out
):
    def collect_daily_report(today):
        return stream_daily_report(
            spark, example_dir, out_dir=out, today=today
        ).collect()

    assert (
        collect_daily_report(worked_example.TODAY) == worked_example.EXPECTED_DAILY_ROWS
    )
    assert collect_daily_report(date(2026, 3, 14))[-1].ReturnDate == "2026-03-13"


def test_restart_without_new_data_writes_no_files(spark, example_dir, out):
    stream_resolved_ballots(spark, example_dir, out_dir=out)
    mtimes_before = get_file_mtimes(out)
    assert stream_resolved_ballots(spark, example_dir, out_dir=out).count() == 15
    assert get_file_mtimes(out) == mtimes_before


def test_polling_stream_ingests_new_files_until_stopped(spark, data, out):
    (data / "ballots.parquet").mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_resolved_ballots, spark, str(data), out_dir=out, poll_seconds=1
        )
        try:
            for batch_id in (0, 1):
                append_file(data, "ballots", worked_example.BALLOTS[batch_id::2])
                deadline = time.monotonic() + 120
                while not (out / "checkpoint" / "commits" / str(batch_id)).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_definition(future.result(), "stream_resolved_ballots", str(data))


def test_source_dir_may_be_empty_but_must_exist(spark, data, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_resolved_ballots(spark, str(data), out_dir=out)
    (data / "ballots.parquet").mkdir(parents=True)
    assert stream_resolved_ballots(spark, str(data), out_dir=out).isEmpty()


def test_refresh_skips_stale_snapshots_and_completes_interrupted_publish(
    spark, data, out
):
    tables = generate_edge_case_tables(seed=4)
    static_tables = {
        name: tables[name] for name in ("ballot_snapshots", "voters", "localities")
    }
    write_tables(data, **static_tables)

    def append_manifest(snapshot_id: int) -> None:
        snapshot_time = datetime(2026, 4, snapshot_id, 6, 5)
        append_file(
            data, "snapshot_manifests", [(snapshot_id, snapshot_time, snapshot_time)]
        )

    def refresh():
        return refresh_on_snapshot(spark, str(data), out_dir=out, files_per_batch=1)

    def read_last_updated() -> str:
        return json.loads((out / "site" / "metadata.json").read_text())["last_updated"]

    append_manifest(2)
    assert refresh().isEmpty(), "snapshot 2 names no election"
    append_manifest(1)
    refresh()
    assert read_last_updated() == "2026-04-01 06:05"

    append_manifest(6)
    with stopped_at("daily.json"):
        refresh()
    assert read_last_updated() == "2026-04-01 06:05"
    append_manifest(4)
    assert_matches_definition(refresh(), "refresh_on_snapshot", str(data))
    assert read_last_updated() == "2026-04-06 06:05"

    published_mtimes = get_file_mtimes(out / "site")
    append_manifest(6)
    append_manifest(3)
    refresh()
    assert get_file_mtimes(out / "site") == published_mtimes
