"""Accuracy metrics for the models and for the simple baselines they must match or beat."""

import numpy as np
import pandas as pd

from earlytally.definitions import load_definition
from tests.compare import connect

SHARE_COLUMNS = ["turnout", "dem_share", "mail_share"]


def load_definition_df(data_dir: str, name: str) -> pd.DataFrame:
    """Run a SQL definition and return its result as a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(load_definition(name)).df()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    labels = labels.to_numpy(dtype=bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank().to_numpy()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def return_propensity(result: pd.DataFrame, data_dir: str) -> tuple[float, float]:
    """Return the AUC of the model and of a baseline using the voter's smoothed past vote rate."""
    history = (
        _load_past_vote_counts(data_dir).reindex(result.identification_number).fillna(0)
    )
    smoothed_rate = (history["sum"] + 1) / (history["size"] + 2)
    return area_under_curve(result.voted, result.probability), area_under_curve(
        result.voted, smoothed_rate
    )


def early_vote_propensity(result: pd.DataFrame, data_dir: str) -> tuple[float, float]:
    """Return the AUC of the model and of a baseline using the voter's past vote count."""
    vote_counts = (
        _load_past_vote_counts(data_dir).reindex(result.state_file_id).fillna(0)["sum"]
    )
    return area_under_curve(result.voted, result.probability), area_under_curve(
        result.voted, vote_counts
    )


def unknown_party_model(result: pd.DataFrame, data_dir: str) -> tuple[float, float]:
    """Return the held-out AUC of the model and of a baseline using the county's Dem share."""
    counties = load_definition_df(data_dir, "voter_master")[
        ["state_file_id", "county_name"]
    ].fillna("(null)")
    df = result.merge(counties).assign(is_dem=lambda voters: voters.party == "Dem")
    train = df[~df.held_out & (df.party != "Unknown")]
    test = df[df.held_out]
    dem_shares = test.county_name.map(train.groupby("county_name").is_dem.mean())
    baseline_auc = area_under_curve(test.is_dem, dem_shares.fillna(train.is_dem.mean()))
    return area_under_curve(test.is_dem, test.dem_probability), baseline_auc


def impute_support_scores(result: pd.DataFrame, data_dir: str) -> tuple[float, float]:
    """Return the held-out RMSE of the model and of a baseline using the mean score per party code."""
    party_codes = load_definition_df(data_dir, "voter_master")[
        ["state_file_id", "likely_party"]
    ].fillna("(null)")
    df = result.merge(party_codes).dropna(subset="known_score")
    train, test = df[~df.held_out], df[df.held_out]
    party_means = test.likely_party.map(
        train.groupby("likely_party").known_score.mean()
    )
    predictions = (test.predicted_score, party_means.fillna(train.known_score.mean()))
    return tuple(
        np.sqrt(((prediction - test.known_score) ** 2).mean())
        for prediction in predictions
    )


def forecast_final_returns(result: pd.DataFrame, data_dir: str) -> tuple[float, float]:
    """Return the total absolute error of the model and of scaling by the past final-to-early ratio."""
    votes = load_definition_df(data_dir, "registered_records").merge(
        _load_past_elections(data_dir)
    )
    votes = votes[votes.voted & votes.file_county.notna()]
    early_share = (
        votes.receipt_day <= votes.election_day - pd.Timedelta(days=14)
    ).mean()
    predictions = (result.forecast, result.returned_so_far / early_share)
    return tuple(
        (prediction - result.final_returned).abs().sum() for prediction in predictions
    )


def precinct_segments(result: pd.DataFrame) -> tuple[float, float]:
    """Return the within-cluster sum of squares of the segments and of a four-quadrant baseline."""
    features = result[SHARE_COLUMNS]
    above_mean = features > features.mean()
    clusterings = (result.segment, 2 * above_mean.dem_share + above_mean.mail_share)
    residuals = (
        features - features.groupby(labels).transform("mean") for labels in clusterings
    )
    return tuple((residual**2).sum().sum() for residual in residuals)


def _load_past_elections(data_dir: str) -> pd.DataFrame:
    return load_definition_df(data_dir, "calendar").sort_values("place")[:-1]


def _load_past_vote_counts(data_dir: str) -> pd.DataFrame:
    records = load_definition_df(data_dir, "kept_records").merge(
        _load_past_elections(data_dir)
    )
    return records.groupby("identification_number").voted.agg(["sum", "size"])
