"""Verify from Spark's event log that a small micro-batch reads only a small fraction of the state."""

import json
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest

from earlytally.catalog import JOBS
from tests.made_up import append_file, write_tables
from tests.worked_example import make_march_datetime

NUM_VOTERS = 60_000


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run the action and return the total number of rows its tasks read from files."""

    def find_event_log() -> Path:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
        return log_path

    start_offset = find_event_log().stat().st_size
    action()
    with find_event_log().open("rb") as log_file:
        log_file.seek(start_offset)
        stages = [
            json.loads(line)
            for line in log_file
            if b"SparkListenerStageCompleted" in line
        ]
    return sum(
        metric["Value"]
        for stage in stages
        for metric in stage["Stage Info"]["Accumulables"]
        if metric["Name"] == "internal.metrics.input.recordsRead"
    )


def ballot(number: int) -> tuple:
    status, received_at = (
        ("Marked", make_march_datetime(9)) if number % 2 else ("Issued", None)
    )
    return (
        f"{number * 7919 % NUM_VOTERS:09d}",
        "Spring",
        status,
        received_at,
        "True",
        "X",
        "P1",
    )


def change(number: int) -> tuple:
    changed_at = make_march_datetime(1) + timedelta(minutes=number)
    return (number, number % NUM_VOTERS, "U", changed_at, changed_at, *ballot(number))


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("stream_resolved_ballots", "ballots"),
        ("stream_daily_report", "ballots"),
        ("stream_precinct_report", "ballot_changes"),
        ("stream_county_report_two_feeds", "ballot_changes"),
        ("stream_hourly_activity", "ballot_changes"),
        ("stream_overdue_ballots", "ballot_changes"),
        ("stream_second_returns", "ballot_changes"),
    ],
)
def test_single_row_batch_reads_under_ten_percent_of_state(spark, tmp_path, name, feed):
    data_dir = tmp_path / "data"
    make_row = ballot if feed == "ballots" else change
    voters = [
        (f"{n:09d}", n, f"C{n % 50}", f"P{n % 900}", "sd", 1.0)
        for n in range(NUM_VOTERS)
    ]
    write_tables(data_dir, voters=voters, localities=[], voter_updates=[])

    def run_job() -> None:
        JOBS[name](spark, str(data_dir), out_dir=tmp_path / "out")

    append_file(data_dir, feed, [make_row(i) for i in range(NUM_VOTERS)])
    assert count_rows_read(spark, run_job) >= NUM_VOTERS
    append_file(data_dir, feed, [make_row(NUM_VOTERS + 77)])
    assert 0 < count_rows_read(spark, run_job) < NUM_VOTERS / 10
