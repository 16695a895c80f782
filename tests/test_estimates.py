"""Compare sketch estimates with exact results, and raking with a reference implementation."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from earlytally.analysis.raking import compute_raking_weights, rake_returns
from earlytally.analysis.sketches import (
    approx_distinct_voters,
    approx_election_overlap,
    approx_frequent_ids,
    approx_score_quantiles,
    estimate_frequent_ids,
    estimate_overlap,
)
from earlytally.definitions import load_definition
from tests.compare import assert_same_rows, query


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_electorate(data_dir: str, columns: str) -> list[tuple]:
    return query(data_dir, f"SELECT {columns} FROM ({load_definition('electorate')})")


def test_distinct_voters(spark, data_dir):
    exact = defaultdict(set, {("total", None, None): set()})
    live_ballots_sql = """
        SELECT election_name, locality_name, identification_number FROM ballots
        WHERE election_name IS NOT NULL AND identification_number IS NOT NULL
            AND ballot_status NOT IN ('Deleted', 'Not Issued')
    """
    for election, locality, voter_id in query(data_dir, live_ballots_sql):
        exact["both", election, locality].add(voter_id)
        exact["election", election, None].add(voter_id)
        exact["locality", None, locality].add(voter_id)
        exact["total", None, None].add(voter_id)
    rows = approx_distinct_voters(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(exact.keys())
    for row in rows:
        assert row.voter_estimate == pytest.approx(len(exact[row[:3]]), rel=0.05, abs=2)


def test_election_overlap(spark, data_dir):
    votes_sql = """
        SELECT election_name, list(identification_number) FROM ballots
        WHERE election_name IS NOT NULL AND identification_number IS NOT NULL
            AND ballot_status IN ('Marked', 'Pre-Processed', 'On Machine')
            AND ballot_receipt_date IS NOT NULL
        GROUP BY ALL
    """
    voters = {election: set(ids) for election, ids in query(data_dir, votes_sql)}
    rows = approx_election_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(voters), 2))
    for a, b, union_estimate, intersection_estimate in rows:
        tolerance = max(0.05 * len(voters[a] | voters[b]), 2)
        assert abs(union_estimate - len(voters[a] | voters[b])) <= tolerance
        assert abs(intersection_estimate - len(voters[a] & voters[b])) <= tolerance


def test_election_overlap_beyond_sketch_capacity(spark):
    ballots = spark.range(600_000).selectExpr(
        "if(id < 300000, 'a', 'b') AS election_name",
        "string(if(id < 300000, id, id - 100000)) AS identification_number",
        "'Marked' AS ballot_status",
        "TIMESTAMP_NTZ '2026-03-06 00:00:00' AS ballot_receipt_date",
    )
    (row,) = estimate_overlap(ballots).collect()
    assert row[2:] == pytest.approx((500_000, 100_000), abs=25_000)


def test_score_quantiles(spark, data_dir):
    scores = defaultdict(list)
    status_expr = "CASE WHEN voted THEN 'voted' WHEN outstanding THEN 'outstanding' ELSE 'other' END"
    for county, group, score in query_electorate(
        data_dir, f"county_name, {status_expr}, dem_support"
    ):
        if score is not None and 0 <= score <= 100:
            scores[county, group].append(score)
    rows = approx_score_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.voter_count for row in rows} == {
        k: len(v) for k, v in scores.items()
    }
    for row in rows:
        group = scores[row[:2]]
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            assert value in group
            assert sum(score < value for score in group) <= (quantile + 0.02) * len(
                group
            )
            assert sum(score <= value for score in group) >= (quantile - 0.02) * len(
                group
            )


def test_frequent_ids(spark, data_dir):
    ids = query(data_dir, "SELECT identification_number FROM ballots")
    exact = Counter(voter_id for (voter_id,) in ids)
    del exact[None]
    total = exact.total()
    estimates = dict(approx_frequent_ids(spark, data_dir).collect())
    assert {
        voter_id for voter_id, count in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    for voter_id, estimate in estimates.items():
        assert exact[voter_id] >= 0.001 * total
        assert abs(estimate - exact[voter_id]) <= max(0.0005 * total, 1)


def test_frequent_ids_beyond_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 500 = 0 THEN 'in' WHEN id % 1002 = 1 THEN 'out' ELSE string(id) END"
    ballots = spark.range(500_000).selectExpr(f"{id_expr} AS identification_number")
    assert dict(estimate_frequent_ids(ballots).collect()) == {
        "in": pytest.approx(1000, abs=250)
    }


def reference_raking(voters: list[tuple], iterations: int) -> list[tuple]:
    votes = Counter(
        ((county, name), party) for county, name, party, voted in voters if voted
    )
    precincts = {precinct for precinct, _ in votes}
    parties = {party for _, party in votes}
    population = [
        (v[:2], v[2]) for v in voters if v[:2] in precincts and v[2] in parties
    ]
    weights = dict.fromkeys(votes, 1.0)
    for margin in (1, 0) * iterations:
        targets, weighted_totals = (
            Counter(cell[margin] for cell in population),
            Counter(),
        )
        for cell, weight in weights.items():
            weighted_totals[cell[margin]] += weight * votes[cell]
        weights = {
            c: w * targets[c[margin]] / weighted_totals[c[margin]]
            for c, w in weights.items()
        }
    return [
        (*precinct, party, votes[precinct, party], w)
        for (precinct, party), w in weights.items()
    ]


def test_raking(spark, data_dir):
    voters = query_electorate(data_dir, "county_name, precinct_name, party, voted")
    assert_same_rows(
        rake_returns(spark, data_dir).collect(), reference_raking(voters, 20)
    )


@pytest.mark.parametrize("iterations", [1, 2])
def test_raking_excludes_parties_and_precincts_without_votes(spark, iterations):
    voters = [
        *[("a", None, "Dem", voted) for voted in (True, False, False)],
        *[("a", None, "Rep", True), ("a", None, "Unknown", False)],
        *[
            (None, "p", "Dem", True),
            (None, "p", "Rep", False),
            ("b", "p", "Dem", False),
        ],
    ]
    schema = "county_name string, precinct_name string, party string, voted boolean"
    weights = compute_raking_weights(spark.createDataFrame(voters, schema), iterations)
    assert_same_rows(weights.collect(), reference_raking(voters, iterations))
