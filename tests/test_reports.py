"""Tests for the core reports using the hand-computed example election and variations of it."""

from dataclasses import replace
from datetime import date

import pytest
from earlytally.plans.ballots import kept_records
from earlytally.plans.elections import NoElectionError, resolve_election
from earlytally.reports.precincts import (
    precinct_report,
    precinct_report_collated,
    report_precincts,
    statewide_summary,
    sum_state,
)
from earlytally.reports.records import active_election
from earlytally.rules import STANDARD_RULES
from earlytally.sources.folder import read_table, read_tables
from tests import worked_example as example
from tests.compare import assert_same_rows
from tests.made_up import write_tables
from tests.worked_example import TODAY, make_march_datetime


@pytest.fixture
def varied(tmp_path):
    """Return a function that writes the example dataset with the given tables overridden."""
    return lambda **overrides: write_tables(
        tmp_path, **(example.INPUT_TABLES | overrides)
    )


def set_column_value(rows: list[tuple], col_index: int, value, key=None) -> list[tuple]:
    """Return the rows with one column set, only where the first field equals `key` if given."""
    return [
        (
            (*row[:col_index], value, *row[col_index + 1 :])
            if key in (None, row[0])
            else row
        )
        for row in rows
    ]


def test_explicit_election_overrides_active_election(spark, example_dir):
    assert (
        statewide_summary(spark, example_dir, election="Autumn").first().VotedCount == 1
    )
    with pytest.raises(NoElectionError, match="'autumn'"):
        statewide_summary(spark, example_dir, election="autumn")


@pytest.mark.parametrize(
    ("receipts", "active"),
    [
        ({"b": make_march_datetime(2), "a": make_march_datetime(1)}, "b"),
        ({"b": make_march_datetime(1), "B": make_march_datetime(1)}, "B"),
        ({"a": None, "Governor's": make_march_datetime(1)}, "Governor's"),
        ({"b": None, "": None}, ""),
    ],
)
def test_active_election_has_the_latest_receipt(spark, varied, receipts, active):
    rows = [
        ("v", name, None, receipt, None, None, None)
        for name, receipt in receipts.items()
    ]
    assert (
        resolve_election(read_table(spark, varied(ballots=rows), "ballots")) == active
    )


@pytest.mark.parametrize("job", [active_election, precinct_report])
@pytest.mark.parametrize("ballots", [[], set_column_value(example.BALLOTS, 1, None)])
def test_fails_without_an_election(spark, varied, job, ballots):
    with pytest.raises(NoElectionError):
        job(spark, varied(ballots=ballots))


def test_nan_score_is_classified_as_unknown(spark, varied):
    data_dir = varied(voters=set_column_value(example.VOTERS, 5, float("nan"), "v03"))
    summary = statewide_summary(spark, data_dir).first()
    assert (summary.DemVotedCount, summary.UnknownVotedCount) == (1, 5)


def test_only_collated_report_ignores_case_and_trailing_spaces(spark, varied):
    data_dir = varied(voters=set_column_value(example.VOTERS, 4, "SD ", "v01"))
    assert sum_state(precinct_report(spark, data_dir)).first().DemVotedCount == 1
    assert (
        sum_state(precinct_report_collated(spark, data_dir)).first()
        == example.EXPECTED_SUMMARY_ROW
    )


def test_rules_are_configurable(spark, example_dir):
    tables = read_tables(spark, example_dir, "ballots", "voters", "localities")
    summary = sum_state(
        report_precincts(*tables, rules=replace(STANDARD_RULES, score_cutoff=60))
    )
    assert summary.select("DemVotedCount", "RepVotedCount").first() == (1, 3)


def test_deduplication_is_order_independent_and_idempotent(spark, odd_dir):
    ballots = read_table(spark, odd_dir, "ballots")
    deduplicated = kept_records(ballots)
    assert_same_rows(
        kept_records(ballots.union(ballots).repartition(7)).collect(),
        deduplicated.collect(),
    )
    assert_same_rows(kept_records(deduplicated).collect(), deduplicated.collect())
