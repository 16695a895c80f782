"""Estimate the party lean of voters who are undetermined in the voter file.

Voters whose id ends in 0 or 5 are held out of training, so accuracy can be measured directly
from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    right,
    struct,
    when,
)

from earlytally.functions.ballots import channel, is_ongoing
from earlytally.functions.voters import valid_score
from earlytally.models.regression import (
    fit_logistic_regression,
    fit_linear_regression,
    smoothed_log_odds,
)
from earlytally.operators.joins import join_null_safe
from earlytally.operators.skew import left_join_skewed
from earlytally.plans.ballots import without_location, kept_records
from earlytally.plans.voters import get_master_records
from earlytally.rules import STANDARD_RULES
from earlytally.scratch import materialize, stage
from earlytally.sources.folder import read_table, read_tables

# Prior weights, in voters, that shrink a county towards the state mean and a precinct towards
# its county.
_COUNTY_PRIOR = 10
_PRECINCT_PRIOR = 30


def unknown_party_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each voter's probability of being Dem from their location and voting history.

    The voter's own party code and score are not features, so it also applies to Unknown voters.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return predict_party(
        kept_records(without_location(ballots)), get_master_records(voters)
    )


def predict_party(
    deduplicated_ballots: DataFrame, master_records: DataFrame
) -> DataFrame:
    """Return each voter's `party`, `held_out` flag and predicted `dem_probability`."""
    ballot_counts = deduplicated_ballots.groupBy(
        col("identification_number").alias("state_file_id")
    ).agg(
        count_if(channel() == "Mail").alias("by_mail"),
        count(channel()).alias("cast"),
        count_if(is_ongoing()).alias("listed"),
    )
    has_known_party = col("party") != "Unknown"
    voters = materialize(
        master_records.join(ballot_counts, "state_file_id", "left")
        .fillna(0, ballot_counts.columns[1:])
        .withColumn("held_out", has_known_party & _is_test_id())
        .withColumn(
            "label",
            when(has_known_party & ~_is_test_id(), expr("double(party = 'Dem')")),
        )
        .drop("voter_file_id", "likely_party", "dem_support")
    )
    base_rate = _mean(voters, "label", default=0.5)
    voters = materialize(_with_location_effects(voters, col("label") - base_rate))
    features = [
        col("county_effect"),
        col("precinct_effect"),
        smoothed_log_odds(col("by_mail"), col("cast")),
        col("listed") > 0,
    ]
    probability = fit_logistic_regression(
        voters.filter(isnotnull("label")),
        features,
        col("label"),
        lit(1),
        lit(base_rate),
    )
    return voters.select(
        "state_file_id", "party", "held_out", probability.alias("dem_probability")
    )


def impute_support_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every voter's support score from their party code, county and precinct.

    Undetermined voters without a valid score count as Unknown; an imputed score can classify them.
    """
    return predict_scores(get_master_records(read_table(spark, data_dir, "voters")))


def predict_scores(master_records: DataFrame) -> DataFrame:
    """Return each voter's `known_score`, `held_out` flag and `predicted_score`."""
    voters = materialize(
        master_records.withColumn("known_score", valid_score())
        .withColumn("held_out", isnotnull("known_score") & _is_test_id())
        .withColumn("label", when(~_is_test_id(), col("known_score")))
        .drop("voter_file_id", "dem_support", "party")
    )
    code_means = stage(
        voters.groupBy("likely_party").agg(avg("label").alias("code_mean"))
    )
    voters = join_null_safe(voters, code_means, ["likely_party"], "left").fillna(
        {"code_mean": _mean(voters, "label", default=STANDARD_RULES.score_cutoff)}
    )
    residual = col("label") - col("code_mean")
    voters = materialize(_with_location_effects(voters, residual))
    # Add interaction terms: location is more predictive when the party code is uninformative.
    is_undetermined = when(
        col("likely_party").isin(*STANDARD_RULES.decided_codes), 0
    ).otherwise(1)
    effects = [col("county_effect"), col("precinct_effect")]
    features = [*effects, *(effect * is_undetermined for effect in effects)]
    adjustment = fit_linear_regression(
        voters.filter(isnotnull("label")), features, residual, lit(1), lit(0)
    )
    score = greatest(lit(0.0), least(lit(100.0), col("code_mean") + adjustment))
    return voters.select(
        "state_file_id", "known_score", "held_out", score.alias("predicted_score")
    )


def _is_test_id() -> Column:
    return right("state_file_id", lit(1)).isin("0", "5")


def _mean(voters: DataFrame, col_name: str, default: float) -> float:
    return voters.agg(coalesce(avg(col_name), lit(default))).first()[0]


def _with_location_effects(voters: DataFrame, residual: Column) -> DataFrame:
    """Add county and precinct effects: smoothed leave-one-out means of `residual`.

    The residual is null for voters outside the training set. Each voter's own residual is excluded
    from their effects to prevent target leakage.
    """
    location = struct("county_name", "precinct_name")
    voters = voters.withColumns({"own": residual, "place": location})
    precinct_stats = materialize(
        voters.groupBy("place", "county_name").agg(
            expr("coalesce(sum(own), 0) AS precinct_sum"),
            expr("count(own) AS precinct_n"),
        )
    )
    county_stats = precinct_stats.groupBy("county_name").agg(
        expr("sum(precinct_sum) AS county_sum"), expr("sum(precinct_n) AS county_n")
    )
    location_stats = join_null_safe(precinct_stats, county_stats, ["county_name"]).drop(
        "county_name"
    )

    def leave_one_out(level: str) -> tuple[Column, Column]:
        total = expr(f"{level}_sum - coalesce(own, 0)")
        return total, expr(f"{level}_n - int(own IS NOT NULL)")

    (county_sum, county_n), (precinct_sum, precinct_n) = leave_one_out(
        "county"
    ), leave_one_out("precinct")
    adjusted_precinct_sum = precinct_sum - precinct_n * col("county_effect")
    return (
        left_join_skewed(location_stats, voters, ["place"])
        .withColumn("county_effect", county_sum / (county_n + _COUNTY_PRIOR))
        .withColumn(
            "precinct_effect", adjusted_precinct_sum / (precinct_n + _PRECINCT_PRIOR)
        )
        .drop(*location_stats.columns, "own", "county_name", "precinct_name")
    )
