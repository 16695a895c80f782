"""Tests for dashboards driven by the calendar, custom rules or stored tables. All rows are synthetic."""

import json
from datetime import date, datetime

import pytest

from earlytally.dashboard.editions import publish_under_rules
from earlytally.dashboard.maintained import refresh_from_maintained_list
from earlytally.definitions import load_definition
from tests import worked_example as example
from tests.compare import query
from tests.made_up import write_tables
from tests.stops import stopped_at
from tests.worked_example import make_march_datetime

CALENDAR = [("Spring", date(2026, 3, 7), date(2026, 3, 31))]


def load(path):
    return json.loads(path.read_text(encoding="utf-8"))


def test_standard_edition_matches_collated_report(spark, odd_dir, tmp_path):
    fields_df = publish_under_rules(spark, odd_dir, out_dir=tmp_path)
    assert {row.edition for row in fields_df.collect()} == {"standard", "custom"}
    precincts = [
        tuple(row.values()) for row in load(tmp_path / "standard" / "precincts.json")
    ]
    assert precincts == query(odd_dir, load_definition("precinct_report_collated"))


def test_custom_rules_apply_to_every_output_file(spark, example_dir, tmp_path):
    rule_overrides = {
        "mail_statuses": ["Marked", "Pre-Processed", "UNMARKED"],
        "score_cutoff": 60,
    }
    (tmp_path / "rules.json").write_text(json.dumps({"mine": rule_overrides}))
    publish_under_rules(
        spark, example_dir, out_dir=tmp_path, rules_file=tmp_path / "rules.json"
    )
    # v07's unmarked ballot now counts, and v03 (score 50) is no longer classified as Dem.
    summary, daily_rows = (
        load(tmp_path / "mine" / f"{name}.json") for name in ("summary", "daily")
    )
    assert (
        summary["VotedCount"],
        summary["DemVotedCount"],
        summary["RepVotedCount"],
    ) == (9, 1, 3)
    assert (daily_rows[-1]["CumTotalReturned"], daily_rows[-1]["CumInPersonDem"]) == (
        9,
        0,
    )


def test_refresh_from_maintained_list_resumes_after_failure(spark, tmp_path):
    def make_change(
        change_id: int, record_id: int, op: str, arrived_at: datetime, voter_id: str
    ) -> tuple:
        ballot = (
            voter_id,
            "SPRING ",
            "marked",
            make_march_datetime(2),
            "True",
            "ALDER CO",
            "P1",
        )
        return (
            change_id,
            record_id,
            op,
            make_march_datetime(change_id),
            arrived_at,
            *ballot,
        )

    data_dir = write_tables(
        tmp_path / "data",
        ballot_lines=[
            (1, "a.csv", "v01,Old,Marked,2023-10-01,1,ALDER CO,P1"),
            (2, "a.csv", "bad"),
        ],
        ballot_changes=[
            make_change(3, 1, "I", make_march_datetime(3), "v01"),
            make_change(4, 2, "I", make_march_datetime(12), "v02"),
            make_change(5, 1, "D", make_march_datetime(15), "v01"),
        ],
        voters=example.VOTERS,
        voter_updates=[
            (1, "U", make_march_datetime(14), "v02", 102, "Birch", "P1", "sd", 90.0)
        ],
        localities=example.LOCALITIES,
        elections=CALENDAR,
    )

    def run_refresh(*refresh_times: datetime) -> list:
        fields_df = refresh_from_maintained_list(
            spark,
            data_dir,
            out_dir=tmp_path / "out",
            mornings=refresh_times,
            ignore_case=True,
        )
        field_values = {
            (*row[:2], row.field_name): row.field_value for row in fields_df.collect()
        }
        selected_fields = [
            ("counties", "CountyName"),
            ("summary", "VotedCount"),
            ("summary", "DemVotedCount"),
            ("daily", "ReturnDate"),
            ("metadata", "election_day"),
        ]
        return [
            [field_values[i + 1, *field] for field in selected_fields]
            for i in range(len(refresh_times))
        ]

    run_refresh(make_march_datetime(1))
    with stopped_at("daily.json"):
        run_refresh(make_march_datetime(1), make_march_datetime(12))
    assert run_refresh(
        make_march_datetime(1), make_march_datetime(12), make_march_datetime(20)
    ) == [
        ["alder", "1", "1", "2023-10-01", None],
        ["alder", "2", "1", "2026-03-07", "2026-03-31"],
        ["birch", "1", "1", "2026-03-07", "2026-03-31"],
    ]
    with pytest.raises(ValueError, match="already past"):
        run_refresh(make_march_datetime(5))
