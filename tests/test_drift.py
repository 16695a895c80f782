"""Tests for reconciling the change log with many snapshots. All ballots are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from earlytally.history.drift import reconcile_log_with_snapshots
from tests.compare import assert_matches_definition, assert_same_rows
from tests.made_up import generate_edge_case_tables, write_tables

START = datetime(2026, 3, 1)


def at_hour(hour_offset: int) -> datetime:
    return START + timedelta(hours=hour_offset)


def find_event_log(spark) -> Path:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    return log_path


def run_reconciliation(spark, data_dir: str) -> tuple[list, int]:
    """Run the reconciliation job and return its rows and the number of shuffle records written."""
    start_offset = find_event_log(spark).stat().st_size
    rows = reconcile_log_with_snapshots(spark, data_dir).collect()
    with find_event_log(spark).open("rb") as log_file:
        log_file.seek(start_offset)
        stages = [
            json.loads(line)
            for line in log_file
            if b"SparkListenerStageCompleted" in line
        ]
    return rows, sum(
        metric["Value"]
        for stage in stages
        for metric in stage["Stage Info"]["Accumulables"]
        if metric["Name"] == "internal.metrics.shuffle.write.recordsWritten"
    )


def test_change_log_is_not_shuffled_per_snapshot(spark, tmp_path):
    ballots = [
        (str(n), "Spring", "Issued", None, "True", "A", "P1") for n in range(2000)
    ]
    data_dir = write_tables(
        tmp_path,
        ballot_changes=[
            (n, n, "I", START, START, *row) for n, row in enumerate(ballots)
        ],
        ballot_snapshots=[(0, *row) for row in ballots],
        snapshot_manifests=[(n, at_hour(n), at_hour(n)) for n in range(20)],
    )
    rows, shuffled_row_count = run_reconciliation(spark, data_dir)
    expected_findings = enumerate(["agrees"] + ["missing_from_snapshot"] * 19)
    assert_same_rows(
        rows, [(n, "Spring", "A", finding, 2000) for n, finding in expected_findings]
    )
    assert 0 < shuffled_row_count < 4 * len(ballots)


@pytest.mark.parametrize("heavy", [False, True])
def test_reconciles_many_snapshots_with_tied_and_out_of_order_timestamps(
    spark, request, tmp_path, heavy
):
    if heavy:
        request.getfixturevalue("heavy_keys")
    rng = random.Random(3)
    ballot_states = [
        row[2:] for row in generate_edge_case_tables(seed=3)["ballots"][:8]
    ]

    def make_ballot() -> tuple:
        ballot_key = rng.choice([None, *"1234567"]), rng.choice(
            ["Spring", "Autumn", None]
        )
        return (*ballot_key, *rng.choice(ballot_states))

    def make_change(change_id: int) -> tuple:
        change_hour = rng.randrange(100)
        arrival_hour = change_hour + rng.choice([-3, 0, 0, 5, 40])
        record_id = rng.randrange(40)
        op = rng.choice("IUUD")
        return (
            change_id,
            record_id,
            op,
            at_hour(change_hour),
            at_hour(arrival_hour),
            *make_ballot(),
        )

    changes = [make_change(change_id) for change_id in range(500)]
    snapshot_rows = [(rng.randrange(145), *make_ballot()) for _ in range(4000)]
    manifests = [
        (n, at_hour(rng.randrange(-5, 110)), at_hour(200)) for n in range(-3, 140)
    ]
    data_dir = write_tables(
        tmp_path,
        ballot_changes=changes + changes[::7],
        ballot_snapshots=snapshot_rows + snapshot_rows[::7],
        snapshot_manifests=manifests + manifests[::7],
    )
    result_df = reconcile_log_with_snapshots(spark, data_dir)
    assert_matches_definition(result_df, "reconcile_log_with_snapshots", data_dir)
    assert len({row.finding for row in result_df.collect()}) == 5
