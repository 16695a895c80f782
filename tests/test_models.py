"""Tests for model accuracy on held-out data, target leakage and edge-case inputs."""

import random
from datetime import date, datetime

import numpy as np
import pytest

from earlytally.catalog import JOBS
from earlytally.definitions import load_definition
from earlytally.models.nowcast import nowcast_daily_returns
from tests import accuracy
from tests.compare import assert_same_rows, query
from tests.made_up import generate_edge_case_tables, write_tables

# Model name -> (prediction column, lower bound, upper bound).
PREDICTION_BOUNDS = {
    "return_propensity": ("probability", 0, 1),
    "early_vote_propensity": ("probability", 0, 1),
    "unknown_party_model": ("dem_probability", 0, 1),
    "impute_support_scores": ("predicted_score", 0, 100),
    "forecast_final_returns": ("forecast", 0, 1e12),
    "precinct_segments": ("segment", 0, 3),
}


def run_model(spark, name: str, data_dir: str):
    result = JOBS[name](spark, data_dir).toPandas()
    column, lower_bound, upper_bound = PREDICTION_BOUNDS[name]
    assert result[column].between(lower_bound, upper_bound).all()
    return result


def load_latest_records(data_dir: str):
    latest_election = accuracy.load_definition_df(data_dir, "calendar").nlargest(
        1, "place"
    )
    return accuracy.load_definition_df(data_dir, "registered_records").merge(
        latest_election
    )


def test_return_propensity(spark, medium_dir):
    result = run_model(spark, "return_propensity", medium_dir)
    ongoing_voters = load_latest_records(medium_dir).query(
        "ongoing == 'True' and identification_number.notna()"
    )
    columns = ["identification_number", "voted"]
    assert_same_rows(result[columns].values, ongoing_voters[columns].values)
    model_score, baseline_score = accuracy.return_propensity(result, medium_dir)
    assert model_score >= baseline_score - 0.02


def test_early_vote_propensity(spark, medium_dir):
    result = run_model(spark, "early_vote_propensity", medium_dir)
    assert sorted(result.state_file_id) == sorted(
        accuracy.load_definition_df(medium_dir, "voter_master").state_file_id
    )
    voted_ids = load_latest_records(medium_dir).query("voted").state_file_id.dropna()
    assert set(result.query("voted").state_file_id) == set(voted_ids)
    model_score, baseline_score = accuracy.early_vote_propensity(result, medium_dir)
    assert model_score >= baseline_score - 0.02


def test_unknown_party_model(spark, medium_dir):
    result = run_model(spark, "unknown_party_model", medium_dir)
    ends_in_0_or_5 = result.state_file_id.str.endswith(("0", "5"))
    assert result.held_out.equals(ends_in_0_or_5 & (result.party != "Unknown"))
    model_score, baseline_score = accuracy.unknown_party_model(result, medium_dir)
    assert model_score > baseline_score


def test_impute_support_scores(spark, medium_dir):
    result = run_model(spark, "impute_support_scores", medium_dir)
    model_error, baseline_error = accuracy.impute_support_scores(result, medium_dir)
    assert model_error < baseline_error


def test_forecast_final_returns(spark, medium_dir):
    result = run_model(spark, "forecast_final_returns", medium_dir)
    counties = (
        accuracy.load_definition_df(medium_dir, "voter_master")
        .county_name.dropna()
        .unique()
    )
    votes = load_latest_records(medium_dir).query("voted")
    votes = votes.assign(early=(votes.election_day - votes.receipt_day).dt.days >= 14)
    counts = (
        votes.groupby("file_county")
        .early.agg(["sum", "size"])
        .reindex(counties, fill_value=0)
    )
    assert_same_rows(
        result.drop(columns="forecast").values, counts.reset_index().values
    )
    assert (result.forecast >= result.returned_so_far).all()
    model_error, baseline_error = accuracy.forecast_final_returns(result, medium_dir)
    assert model_error < baseline_error


def count_votes_as_of(data_dir: str, as_of: date) -> dict:
    """Count deduplicated votes per election and day from changes that arrived before `as_of`."""
    sql = f"""
        WITH known AS (SELECT * FROM ballot_changes WHERE arrived_at < DATE '{as_of}')
        SELECT election_name, receipt_day, count(*) FROM (
            WITH ballot_changes AS (SELECT * FROM known),
            ballots AS ({load_definition("merge_ballot_changes")})
            {load_definition("kept_records")}
        )
        WHERE voted AND receipt_day >= DATE '2026-03-06' AND receipt_day < DATE '{as_of}'
        GROUP BY ALL
    """
    return {(election, day): votes for election, day, votes in query(data_dir, sql)}


def test_nowcast_has_lower_error_than_reported_counts(spark, medium_dir):
    today = date(2026, 4, 10)
    daily_returns = nowcast_daily_returns(spark, medium_dir, today=today).collect()
    assert {row[:2]: row.reported for row in daily_returns} == count_votes_as_of(
        medium_dir, today
    )
    final_counts = count_votes_as_of(medium_dir, date(2027, 1, 1))
    errors = [
        sum(abs(r[col] - final_counts.get(r[:2], 0)) for r in daily_returns)
        for col in ("expected", "reported")
    ]
    assert errors[0] < errors[1]


def test_forecast_uses_ratio_from_single_historical_observation(spark, tmp_path):
    calendar = [
        (str(year), date(year, 3, 1), date(year, 4, 21)) for year in (2025, 2026)
    ]
    voters = [(str(n), n, "Alder", "P1", "sd", 1.0) for n in range(2000)]
    ballots = [
        (str(n), str(year), "Marked", datetime(year, 3 + n % 2, 20), "True", None, None)
        for year in (2025, 2026)
        for n in range(2000)
    ]
    data_dir = write_tables(
        tmp_path, ballots=ballots, voters=voters, elections=calendar
    )
    forecast = run_model(spark, "forecast_final_returns", data_dir)
    assert forecast.values.tolist() == [["Alder", 1000, 2000, 2000.0]]


def test_precinct_segments(spark, medium_dir):
    result = run_model(spark, "precinct_segments", medium_dir)
    profiles = [
        (
            *precinct,
            len(votes) / len(voters),
            *map(float, (votes == ["Dem", "Mail"]).mean()),
        )
        for precinct, voters in accuracy.load_definition_df(
            medium_dir, "electorate"
        ).groupby(["county_name", "precinct_name"])
        if len(votes := voters.loc[voters.voted, ["party", "channel"]])
    ]
    assert_same_rows(result.drop(columns="segment").values, profiles)

    centroids = result.groupby("segment")[accuracy.SHARE_COLUMNS].mean()
    offsets = (
        result[accuracy.SHARE_COLUMNS].to_numpy()[:, np.newaxis] - centroids.to_numpy()
    )
    assert (
        centroids.index[(offsets**2).sum(axis=2).argmin(axis=1)] == result.segment
    ).mean() >= 0.9
    model_cost, quadrant_cost = accuracy.precinct_segments(result)
    assert model_cost <= 1.25 * quadrant_cost


@pytest.mark.parametrize("name", PREDICTION_BOUNDS)
def test_all_edge_case_rows_get_a_prediction(spark, odd_dir, heavy_keys, name):
    result = run_model(spark, name, odd_dir)
    if "state_file_id" in result:
        assert len(result) == len(accuracy.load_definition_df(odd_dir, "voter_master"))
    assert len(result)


@pytest.mark.parametrize("name", PREDICTION_BOUNDS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert run_model(spark, name, empty_dir).empty


@pytest.mark.parametrize(
    "name", ["return_propensity", "early_vote_propensity", "forecast_final_returns"]
)
def test_first_election_is_predicted_without_history(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=6)
    data_dir = write_tables(tmp_path, **tables | {"elections": tables["elections"][:1]})
    assert len(run_model(spark, name, data_dir))


@pytest.mark.parametrize("name", list(PREDICTION_BOUNDS)[:5])
def test_predictions_have_no_target_leakage(spark, tmp_path, name):
    def generate_tables(holdout_seed: int) -> dict:
        """Generate synthetic data; `holdout_seed` sets late Spring votes and held-out scores."""
        rng = random.Random(7)
        holdout_rng = random.Random(holdout_seed)
        voters, ballots = [], []
        for i in range(200):
            voter_id = str(i)
            score_rng = holdout_rng if i % 5 == 0 else rng
            voters.append(
                (voter_id, i, *rng.choices("ABC", k=2), "nd", score_rng.uniform(0, 100))
            )
            for election in ("Unused", "Autumn", "Governor's: 3/4", "Spring"):
                day = rng.choice([datetime(2025, 1, 2), datetime(2026, 4, 20)])
                is_held_out = (
                    election == "Spring" and day.year == 2026 and "party" not in name
                )
                status = (holdout_rng if is_held_out else rng).choice(
                    ["Marked", "On Machine", "Issued"]
                )
                ballots.append((voter_id, election, status, day, "True", None, None))
        return {
            "voters": voters,
            "ballots": ballots,
            "elections": generate_edge_case_tables(0)["elections"],
        }

    results = [
        run_model(spark, name, write_tables(tmp_path / str(n), **generate_tables(n)))
        for n in (1, 2)
    ]
    first, second = (
        result.set_index(result.columns[0]).sort_index() for result in results
    )
    prediction_col = PREDICTION_BOUNDS[name][0]
    assert not first.drop(columns=prediction_col).equals(
        second.drop(columns=prediction_col)
    )
    assert np.allclose(first[prediction_col], second[prediction_col])
