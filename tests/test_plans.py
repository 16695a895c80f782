"""Check physical plans for large inputs, simulated by disabling automatic broadcast joins."""

import re

import pytest

from earlytally.catalog import JOBS
from earlytally.reports.precincts import report_precincts
from earlytally.sources.folder import read_tables
from tests.settings import settings

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(job_name: str) -> str:
        with settings(spark, LARGE_SCALE_CONF):
            JOBS[job_name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles_by_column(plan: str, column: str) -> int:
    return len(re.findall(rf"- Exchange hashpartitioning\({column}#", plan))


def test_precinct_report_shuffles_each_large_table_once(plan):
    plan_text = plan("precinct_report")
    assert count_shuffles_by_column(plan_text, "identification_number") == 2
    assert plan_text.count("FileScan") == 3


def test_tables_bucketed_by_id_are_not_shuffled(spark, small_dir, capsys):
    ballots, voters, localities = read_tables(
        spark, small_dir, "ballots", "voters", "localities"
    )
    ballots.write.bucketBy(4, "identification_number").saveAsTable("ballots")
    voters.write.bucketBy(4, "state_file_id").saveAsTable("voters")
    with settings(spark, LARGE_SCALE_CONF):
        report_precincts(
            spark.table("ballots"), spark.table("voters"), localities
        ).explain()
    assert (
        count_shuffles_by_column(capsys.readouterr().out, "identification_number") == 0
    )


def test_election_and_status_filters_are_pushed_down(plan):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*? ReadSchema", plan("precinct_report"))
    )
    assert "EqualTo(election_name," in pushed_filters
    assert "Not(In(ballot_status" in pushed_filters


@pytest.mark.parametrize(
    ("name", "unused"),
    [("county_report", "precinct")],
)
def test_unused_location_columns_are_pruned(plan, name, unused):
    assert not re.search(f"ReadSchema: .*({unused})", plan(name))


def test_voter_history_avoids_calendar_join_shuffle_and_ballot_sort(
    spark, small_dir, capsys
):
    JOBS["voter_history"](spark, small_dir).explain()
    plan_text = capsys.readouterr().out
    assert count_shuffles_by_column(plan_text, "election_name") == 0
    assert set(re.findall(r"Sort\w* ?[\[(](\w+)", plan_text)) == {"election_day"}


def test_election_pairs_are_not_generated_in_a_single_partition(plan):
    assert not re.search("Window|SinglePartition", plan("approx_election_overlap"))


def test_audit_sample_and_weights_share_one_ballot_scan(plan):
    assert plan("audit_sample").count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "resolved_ballots",
        "classified_ballots",
        "precinct_report",
        "returns_cube",
        "record_funnel",
        "ongoing_return_rates",
        "party_threshold_sweep",
        "party_at_return_time",
        "snapshot_voter_diff",
        "outstanding_backlog",
    ],
)
def test_plan_partially_deduplicates_before_shuffle_without_forced_broadcast(
    plan, name
):
    plan_text = plan(name)
    assert plan_text.count("row_number(), 1, Partial") >= 1
    assert not re.search("Broadcast|CartesianProduct|Python", plan_text)
