"""End-to-end job tests against hand-calculated results. All rows are synthetic."""

from datetime import date

import pytest

from earlytally.catalog import JOBS
from tests import worked_example as example
from tests.compare import assert_same_rows
from tests.made_up import write_tables
from tests.worked_example import make_march_datetime

CALENDAR = [
    ("First", date(2026, 3, 1), date(2026, 3, 10)),
    ("Spring", date(2026, 3, 6), date(2026, 3, 20)),
]


def make_ballot(
    voter_id,
    status="Marked",
    day=9,
    election="Spring",
    office="A",
    precinct="p",
    flag="True",
):
    return (
        voter_id,
        election,
        status,
        day and make_march_datetime(day),
        flag,
        office,
        precinct,
    )


def make_voter(
    state_id, county="Alder", precinct="P1", code="sd", score=50.0, file_id=None
):
    return (state_id, file_id, county, precinct, code, score)


def make_change_log(*changes: tuple) -> list[tuple]:
    """Build numbered change log rows from (record ID, op, change day, arrival day, ballot) tuples."""
    return [
        (
            change_id,
            record_id,
            op,
            make_march_datetime(change_day),
            make_march_datetime(arrival_day),
            *ballot,
        )
        for change_id, (record_id, op, change_day, arrival_day, ballot) in enumerate(
            changes
        )
    ]


def make_manifests(*days: int) -> list[tuple]:
    return [
        (snapshot_id, make_march_datetime(day, 6), make_march_datetime(day, 6))
        for snapshot_id, day in enumerate(days, start=1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects its rows. Inputs default to the worked example."""

    def run_job(job_name: str, options: dict | None = None, **tables) -> list:
        tables = example.INPUT_TABLES | {"elections": CALENDAR} | tables
        return JOBS[job_name](
            spark, write_tables(tmp_path, **tables), **(options or {})
        ).collect()

    return run_job


def test_returned_vs_out(run):
    counts_by_area = {
        ("state", None): [(2, 1), (2, 1), (4, 1)],
        ("county", "Alder"): [(2, 1), (1, 0), (1, 0)],
        ("county", "Birch"): [(0, 0), (1, 1), (2, 1)],
    }
    expected = [
        (*area, party, *counts)
        for area, party_counts in counts_by_area.items()
        for party, counts in zip(("Dem", "Rep", "Unknown"), party_counts, strict=True)
    ]
    assert_same_rows(run("returned_vs_out"), expected)


def test_pool_small_precincts(run):
    precinct_sizes = {
        ("Alder", "big"): 10,
        ("Alder", "x"): 9,
        ("Alder", "y"): 1,
        ("Birch", "z"): 9,
    }
    voters = [
        make_voter(f"{location}{n}", *location)
        for location, size in precinct_sizes.items()
        for n in range(size)
    ]
    pools = run(
        "pool_small_precincts",
        ballots=[make_ballot(row[0]) for row in voters],
        voters=voters,
    )
    assert_same_rows(
        [(*row[:3], row.VotedCount) for row in pools],
        [
            ("precinct", "Alder", "big", 10),
            ("county_pool", "Alder", None, 10),
            ("state_pool", None, None, 9),
        ],
    )


def test_top_outstanding_precincts(run):
    voters = [
        make_voter(str(n), precinct=precinct)
        for n, precinct in enumerate([*"fffedcba", None, None])
    ]
    ballots = [make_ballot(row[0], "Issued", None, precinct=None) for row in voters]
    expected = [("Alder", 1, "f", 3, 0.3)]
    expected += [
        ("Alder", rank, precinct, 1, 0.1)
        for rank, precinct in enumerate("abcd", start=2)
    ]
    assert_same_rows(
        run("top_outstanding_precincts", ballots=ballots, voters=voters), expected
    )


def test_precinct_turnout(run):
    assert_same_rows(
        run("precinct_turnout"),
        [
            ("Alder", "P1", 3, 0, 2, 1, 2 / 3, 1),
            ("Alder", "P2", 3, 0, 2, 0, 2 / 3, 1),
            ("Birch", "P1", 4, 0, 1, 1, 0.25, 1),
            ("Cedar", "P1", 1, 1, 0, 0, 0.0, 1),
            (None, "P9", 1, 0, 1, 0, 1.0, 1),
        ],
    )


def test_pace_vs_previous_election(run):
    ballots = [
        make_ballot("a", day=8, election="First"),
        make_ballot("a", day=17),
        make_ballot("b", day=19),
    ]
    ballots += [make_ballot("late", day=21)]
    rows = run("pace_vs_previous_election", ballots=ballots, voters=[])
    assert len(rows) == 2 * 3 * 47
    daily_pace = sorted(row[2:] for row in rows if row[:2] == ("Spring", "Unknown"))
    assert daily_pace[:5] == [
        (0, 2, 1, 2),
        (1, 2, 1, 2),
        (2, 1, 1, 1),
        (3, 1, 0, None),
        (4, 0, 0, None),
    ]


def test_return_milestones(run):
    ballots = [make_ballot(str(n), day=day) for n, day in enumerate([1, 2, 3, 3, 20])]
    assert run("return_milestones", ballots=ballots) == [
        (
            "Spring",
            "A",
            5,
            make_march_datetime(2),
            make_march_datetime(3),
            make_march_datetime(20),
        )
    ]


VOTING_HISTORY_BALLOTS = [
    make_ballot("stays", election="First"),
    make_ballot("stays", "On Machine"),
    make_ballot("lapses", election="First"),
    make_ballot("opts out", "Issued", None, "First"),
    make_ballot("opts out", "Issued", None, flag="False"),
    make_ballot("joins"),
]


def test_early_voter_cohorts(run):
    assert_same_rows(
        run("early_voter_cohorts", ballots=VOTING_HISTORY_BALLOTS),
        [
            ("First", "Unknown", "First", 2, 2, 1.0),
            ("First", "Unknown", "Spring", 2, 1, 0.5),
            ("Spring", "Unknown", "Spring", 1, 1, 1.0),
        ],
    )


def test_channel_switching(run):
    assert_same_rows(
        run("channel_switching", ballots=VOTING_HISTORY_BALLOTS),
        [
            ("Spring", "Unknown", "Mail", "InPerson", 1, 0.5),
            ("Spring", "Unknown", "Mail", "NoBallot", 1, 0.5),
            ("Spring", "Unknown", "NotVoted", "NotVoted", 1, 1.0),
            ("Spring", "Unknown", "NoBallot", "Mail", 1, 1.0),
        ],
    )


def test_ongoing_list_churn(run):
    churn = run(
        "ongoing_list_churn",
        ballots=[*VOTING_HISTORY_BALLOTS, make_ballot("joins too")],
    )
    assert churn == [("Spring", None, "Unknown", 1, 2, 1, 1)]


def test_support_score_bands(run):
    scores = {"a": 100.0, "b": 90.0, "c": 89.9, "d": 101.0, "e": None}
    voters = [make_voter(voter_id, score=score) for voter_id, score in scores.items()]
    ballots = [
        make_ballot("a"),
        make_ballot("b"),
        make_ballot("c", "Issued", None),
        make_ballot("d"),
    ]
    assert_same_rows(
        run("support_score_bands", ballots=ballots, voters=voters),
        [
            ("Alder", 90, 2, 2, 0, 1.9),
            ("Alder", 80, 1, 0, 1, 0.0),
            ("Alder", -1, 2, 1, 0, None),
        ],
    )


CHAINED_VOTERS = [
    make_voter(state_id, file_id=file_id)
    for state_id, file_id in zip("cbbade", [1, 1, 2, 2, None, None], strict=True)
]


def test_voter_identity_clusters(run):
    assert_same_rows(
        run("voter_identity_clusters", voters=CHAINED_VOTERS),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)],
    )


def test_person_level_returns(run):
    ballots = [
        make_ballot("c", day=8),
        make_ballot("a", office="B"),
        make_ballot("stranger", office="B"),
    ]
    assert_same_rows(
        run("person_level_returns", ballots=ballots, voters=CHAINED_VOTERS),
        [("Spring", "A", 1, 1, 0), ("Spring", "B", 2, 1, 1)],
    )


def test_unmatched_ballots(run):
    voters = [make_voter(state_id) for state_id in ("007", "08", "008", "0")]
    ballots = [make_ballot(state_id) for state_id in ("007", " 7", "8", "00", None)]
    assert_same_rows(
        run("unmatched_ballots", ballots=ballots, voters=voters),
        [(" 7", "A", 1, "007"), ("8", "A", 2, None), ("00", "A", 0, None)],
    )


def test_join_fanout_audit(run):
    voters = [
        make_voter("a"),
        make_voter("a"),
        make_voter("a", "Birch"),
        make_voter("absent"),
        make_voter("absent"),
    ]
    ballots = [make_ballot("a"), make_ballot("b", "Issued", None)]
    assert_same_rows(
        run(
            "join_fanout_audit",
            ballots=ballots,
            voters=voters,
            localities=[("A", "Alder")] * 2,
        ),
        [("voters", "a", 3, True, 1, 2), ("localities", "A", 2, False, 2, 1)],
    )


def test_geography_mismatch_flows(run):
    # In the worked example, only v05's home county differs from their office's county.
    ballots = example.BALLOTS + [
        make_ballot(voter_id, office="BIRCH CITY") for voter_id in ("m1", "m2")
    ]
    voters = [*example.VOTERS, make_voter("m1"), make_voter("m2")]
    assert_same_rows(
        run("geography_mismatch_flows", ballots=ballots, voters=voters),
        [("Alder", "Birch", 1, 0, -1), ("Birch", "Alder", 2, 2, 1)],
    )


def test_multiple_return_audit(run):
    assert_same_rows(
        run("multiple_return_audit"),
        [
            (
                "Spring",
                "v01",
                2,
                make_march_datetime(10, 9),
                make_march_datetime(12, 10),
                True,
                1,
            ),
            (
                "Spring",
                "v02",
                2,
                make_march_datetime(1, 8),
                make_march_datetime(4, 8),
                False,
                1,
            ),
        ],
    )


def test_receipt_date_audit(run):
    ballots = [make_ballot(str(day), day=day) for day in (5, 6, 20, 21, 25, 26)]
    ballots += [make_ballot("x", election="Special")]
    assert_same_rows(
        run("receipt_date_audit", {"today": date(2026, 3, 25)}, ballots=ballots),
        [
            (
                "Spring",
                "A",
                "before_start",
                1,
                make_march_datetime(5),
                make_march_datetime(5),
            ),
            (
                "Spring",
                "A",
                "in_window",
                2,
                make_march_datetime(6),
                make_march_datetime(20),
            ),
            (
                "Spring",
                "A",
                "after_election",
                1,
                make_march_datetime(21),
                make_march_datetime(21),
            ),
            (
                "Spring",
                "A",
                "today",
                1,
                make_march_datetime(25),
                make_march_datetime(25),
            ),
            (
                "Spring",
                "A",
                "future",
                1,
                make_march_datetime(26),
                make_march_datetime(26),
            ),
            (
                "Special",
                "A",
                "no_calendar",
                1,
                make_march_datetime(9),
                make_march_datetime(9),
            ),
        ],
    )


def test_locality_name_suggestions(run):
    offices = ["ALDER CO", " alder co", "BURCH CTY", "BURCH CTY", "ELM"]
    assert_same_rows(
        run(
            "locality_name_suggestions",
            ballots=[make_ballot("a", office=office) for office in offices],
        ),
        [
            (" alder co", 1, "ALDER CO", 0, "Alder"),
            ("BURCH CTY", 2, "BIRCH CITY", 2, "Birch"),
            ("ELM", 1, None, None, None),
        ],
    )


SPELLING_TABLES = {
    "ballots": [
        make_ballot(voter_id) for voter_id in ("a", "b", "c", "moved", "unmatched")
    ],
    "voters": [
        make_voter("a"),
        make_voter("b"),
        make_voter("c", precinct="P2"),
        make_voter("moved", "Birch", None),
    ],
}


def test_precinct_crosswalk(run):
    assert_same_rows(
        run("precinct_crosswalk", **SPELLING_TABLES),
        [("A", "p", "Alder", "P1", 3, 2 / 3)],
    )


def test_repaired_ballot_is_counted_in_its_county_and_precinct(run):
    report = run("repaired_precinct_report", **SPELLING_TABLES)
    assert [(*row[:2], row.VotedCount) for row in report] == [
        ("Alder", "P1", 3),
        ("Alder", "P2", 1),
        ("Birch", "p", 1),
    ]


def test_reporting_gaps(run):
    ballots = [make_ballot(f"a{day}", day=day) for day in range(6, 12)]
    ballots += [
        make_ballot(f"b{n}", day=day, office="B") for n, day in enumerate([6, 10, 10])
    ]
    gaps = run("reporting_gaps", {"today": date(2026, 3, 13)}, ballots=ballots)
    assert_same_rows(gaps, [("B", date(2026, 3, 7), date(2026, 3, 9), 3, 1.0, 2)])


SNAPSHOT_TABLES = {
    "ballot_snapshots": [
        (1, *make_ballot("v01", day=8)),
        (1, *make_ballot("v02", "Issued", None)),
        (2, *make_ballot("v01", day=9)),
        (2, *make_ballot("v02", day=10)),
        (2, *make_ballot("v05", day=11)),
        (3, *make_ballot("v01", election="Summer")),
        (4, *make_ballot("v01", election="Unannounced")),
    ],
    "snapshot_manifests": make_manifests(10, 11, 12),
}


def test_snapshot_county_trend(run):
    assert_same_rows(
        run("snapshot_county_trend", **SNAPSHOT_TABLES),
        [
            (1, "Spring", "Alder", 1, 1, None, None),
            (2, "Spring", "Alder", 2, 0, 1, -1),
            (2, "Spring", "Birch", 1, 0, 1, 0),
            (3, "Summer", "Alder", 1, 0, None, None),
        ],
    )


def test_daily_restatements(run):
    assert_same_rows(
        run("daily_restatements", **SNAPSHOT_TABLES),
        [
            (2, "Spring", date(2026, 3, 8), 1, 0, -1),
            (2, "Spring", date(2026, 3, 9), 0, 1, 1),
            (3, "Spring", date(2026, 3, 9), 1, 0, -1),
            (3, "Spring", date(2026, 3, 10), 1, 0, -1),
            (3, "Summer", date(2026, 3, 9), 0, 1, 1),
        ],
    )


CHANGES = make_change_log(
    (1, "I", 1, 1, make_ballot("v01", "Issued", None)),
    (1, "U", 3, 9, make_ballot("v01", day=2)),
    (2, "I", 1, 1, make_ballot("v02", "Issued", None)),
    (2, "U", 5, 5, make_ballot("v02", day=1)),
    (3, "I", 4, 4, make_ballot("v03", "Issued", None)),
    (4, "I", 5, 5, make_ballot("v04", "On Machine", 7)),
    (4, "D", 6, 6, make_ballot("v04", "On Machine", 7)),
)


def test_county_report_as_known(run):
    report = run(
        "county_report_as_known",
        {"as_of": make_march_datetime(4)},
        ballot_changes=CHANGES,
    )
    assert_same_rows(
        [(*row[:2], row.VotedCount, row.OutCount) for row in report],
        [("known", "Alder", 0, 3), ("actual", "Alder", 1, 2)],
    )


def test_mail_return_curve(run):
    assert_same_rows(
        run("mail_return_curve", ballot_changes=CHANGES),
        [("Spring", 2, 3, 1, 1, 2 / 3), ("Spring", 4, 1, 1, 0, 0.0)],
    )


def test_entry_lag_by_locality(run):
    assert run("entry_lag_by_locality", ballot_changes=CHANGES) == [("A", 3, 1, 1, 4)]


def test_status_transitions(run):
    assert_same_rows(
        run("status_transitions", ballot_changes=CHANGES),
        [
            ("Spring", "Issued", "Marked", False, 2, 72.0),
            ("Spring", "On Machine", None, True, 1, 24.0),
        ],
    )


def test_voter_update_impact(run):
    updates = [
        (1, "U", make_march_datetime(1), *make_voter("v01", "Birch")),
        (2, "D", make_march_datetime(1), *make_voter("v05")),
        (3, "U", make_march_datetime(1), *make_voter("v02", precinct="P5", code="lr")),
        (4, "U", make_march_datetime(1), *make_voter("v06", "Cedar")),
    ]
    assert_same_rows(
        run("voter_update_impact", voter_updates=updates),
        [
            ("Alder", "Dem", "Birch", "Dem", 1, 0),
            ("Birch", "Rep", None, "Unknown", 0, 1),
        ],
    )


def test_reconcile_log_with_snapshots(run):
    changes = make_change_log(
        (1, "I", 1, 1, make_ballot("agrees")),
        (2, "I", 1, 20, make_ballot("in_transit")),
        (3, "I", 1, 1, make_ballot("missing_from_snapshot", office="B")),
        (4, "I", 1, 1, make_ballot("differs", office="B")),
        (5, "I", 20, 20, make_ballot("missing_from_log")),
    )
    snapshot_voter_ids = ["agrees", "in_transit", "differs", "missing_from_log"]
    findings = run(
        "reconcile_log_with_snapshots",
        ballot_changes=changes,
        ballot_snapshots=[
            (1, *make_ballot(voter_id)) for voter_id in snapshot_voter_ids
        ],
        snapshot_manifests=make_manifests(10),
    )
    expected = [("A", voter_id) for voter_id in snapshot_voter_ids] + [
        ("B", "missing_from_snapshot")
    ]
    assert_same_rows(findings, [(1, "Spring", *finding, 1) for finding in expected])


def test_quality_gate_uses_last_passing_snapshot_as_baseline(spark, run, tmp_path):
    snapshot_sizes = {1: 30, 2: 19, 3: 15, 4: 20, 5: 400, 6: 380, 7: 360}
    rows = [
        (n, *make_ballot(str(i), office="ALDER CO"))
        for n in snapshot_sizes
        for i in range(snapshot_sizes[n])
    ]
    rows += [
        (8, *make_ballot("a", election=None)),
        (9, *make_ballot("a", election="Summer")),
    ]
    assert sorted(
        run("gate_snapshots", {"out_dir": tmp_path / "out"}, ballot_snapshots=rows)
    ) == [
        (1, "Spring", 30, None, 0, True),
        (2, "Spring", 19, 1, 1, False),
        (3, "Spring", 15, 1, 1, False),
        (4, "Spring", 20, 1, 0, True),
        (5, "Spring", 400, 4, 0, True),
        (6, "Spring", 380, 5, 0, True),
        (7, "Spring", 360, 6, 1, False),
        (8, None, 0, None, 0, False),
        (9, "Summer", 1, None, 0, True),
    ]
    assert sorted(
        spark.read.parquet(f"{tmp_path}/out/fallen_counties/000001-full").collect()
    ) == [
        (2, 1, "Alder", 30, 19),
        (3, 1, "Alder", 30, 15),
        (7, 6, "Alder", 380, 360),
    ]


def test_ballot_cure_cases(spark, run, tmp_path):
    outcomes = {
        "v01": "cured",
        "v02": "other_ballot",
        "v05": "open",
        "v10": "withdrawn",
    }
    changes = make_change_log(
        *[
            (record_id, "I", 1, 1, make_ballot(voter_id, "Unmarked"))
            for record_id, voter_id in enumerate(outcomes)
        ],
        (0, "U", 2, 2, make_ballot("v01")),
        (8, "I", 2, 2, make_ballot("v02", "On Machine")),
        (3, "D", 2, 2, make_ballot("v10", "Unmarked")),
        (9, "I", 2, 2, make_ballot("v03", "Issued", None)),
    )
    cases = run(
        "ballot_cure_cases", {"out_dir": tmp_path / "out"}, ballot_changes=changes
    )
    assert {case.identification_number: case.outcome for case in cases} == outcomes
    written_rows = spark.read.parquet(
        f"{tmp_path}/out", recursiveFileLookup=True
    ).collect()
    assert written_rows == [
        ("Spring", "v05", 2, "Unmarked", make_march_datetime(1), "open", "Birch", "Rep")
    ]


def test_precinct_return_anomalies(run):
    voters = [make_voter(str(n), precinct="P1" if n else "P2") for n in range(5)]
    ballots = [make_ballot(n, election="First") for n in "01"] + [
        make_ballot(n) for n in "1234"
    ]
    assert_same_rows(
        run("precinct_return_anomalies", ballots=ballots, voters=voters),
        [
            ("Spring", "Alder", "P1", 4, 1, 2.0, 2.0),
            ("Spring", "Alder", "P2", 0, 1, 2.0, -2.0),
        ],
    )
