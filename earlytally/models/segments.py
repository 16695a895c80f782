"""Cluster precincts by early-voting behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from earlytally.plans.voters import build_electorate
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables

SHARE_COLUMNS = ("turnout", "dem_share", "mail_share")


def precinct_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 4,
    election: str | None = None
) -> DataFrame:
    """Cluster precincts into segments with similar turnout, party lean and mail share.

    Field work can then follow one plan per segment instead of one per precinct.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return segment_precincts(
        profile_precincts(build_electorate(ballots, voters, election)), segments
    )


def profile_precincts(electorate: DataFrame) -> DataFrame:
    """Compute the `SHARE_COLUMNS` for each non-null county and precinct with at least one vote."""
    precinct_key = ["county_name", "precinct_name"]
    return (
        electorate.dropna(subset=precinct_key)
        .groupBy(*precinct_key)
        .agg(
            expr("avg(int(voted)) AS turnout"),
            expr("avg(int(party = 'Dem')) FILTER (WHERE voted) AS dem_share"),
            expr("avg(int(channel = 'Mail')) FILTER (WHERE voted) AS mail_share"),
        )
        .filter("turnout > 0")
    )


def segment_precincts(profiles: DataFrame, segments: int) -> DataFrame:
    """Add a k-means `segment`. All shares range from 0 to 1, so no feature scaling is needed."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("segment", lit(0))
    k_means = KMeans(k=segments, predictionCol="segment", maxIter=50, tol=1e-3, seed=1)
    return k_means.fit(features_df).transform(features_df).drop("features")
