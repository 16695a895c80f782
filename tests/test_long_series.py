"""Tests for election calendars and snapshot series too long to inline in a query plan."""

from datetime import date, datetime, timedelta

import pytest

from earlytally.catalog import JOBS
from tests.compare import assert_matches_definition
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    tables = generate_edge_case_tables(seed=8)
    election_days = [date(2020, 1, 1) + timedelta(days=n) for n in range(1001)]
    snapshot_times = {
        -n: datetime(2026, 1, 1) - timedelta(hours=n) for n in range(10_001)
    }
    tables["elections"] = tables["elections"] + [
        (f"Special {day}", day, day) for day in election_days
    ]
    tables["snapshot_manifests"] += [
        (n, time, time) for n, time in snapshot_times.items()
    ]
    return write_tables(tmp_path_factory.mktemp("long"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "replace_elections_from_snapshot",
        "incremental_precinct_refresh",
        "refresh_on_snapshot",
        "snapshot_voter_diff",
        "snapshot_county_trend",
        "daily_restatements",
        "voter_history",
        "early_voter_cohorts",
        "channel_switching",
        "ongoing_list_churn",
    ],
)
def test_exact_jobs_match_sql_definitions(spark, long_dir, name):
    assert_matches_definition(JOBS[name](spark, long_dir), name, long_dir)


@pytest.mark.parametrize(
    "name", ["return_propensity", "early_vote_propensity", "forecast_final_returns"]
)
def test_models_return_non_negative_predictions_for_all_rows(spark, long_dir, name):
    predictions = [row[-1] for row in JOBS[name](spark, long_dir).collect()]
    assert predictions and all(prediction >= 0 for prediction in predictions)
