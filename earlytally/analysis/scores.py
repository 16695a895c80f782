"""Analysis of returns by support score."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    when,
)

from earlytally.functions.lookup import array_literal
from earlytally.functions.voters import party, valid_score
from earlytally.operators.measures import weighted_counts
from earlytally.plans.ballots import ignoring_precinct, deduplicate_election_ballots
from earlytally.plans.tally import (
    join_profiles,
    merge_heavy_ids,
    build_voter_profiles,
    with_crosswalk,
)
from earlytally.plans.voters import build_electorate
from earlytally.rules import STANDARD_RULES
from earlytally.sources.folder import read_tables

NO_BAND = -1
DEFAULT_CUTOFFS = tuple(range(30, 71, 5))


def support_score_bands(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Measure turnout and expected Dem votes per county and ten-point score band.

    Party classification treats a score of 51 the same as 99; the bands give a finer breakdown of
    who is voting.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return count_score_bands(build_electorate(ballots, voters, election))


def count_score_bands(electorate: DataFrame) -> DataFrame:
    """Aggregate an electorate by county and score band.

    A score of 100 falls in band 90, and missing or invalid scores fall in `NO_BAND`.
    """
    score = valid_score()
    band = when(score.isNull(), NO_BAND).otherwise(
        least(floor(score / 10) * 10, lit(90))
    )
    return electorate.groupBy("county_name", band.cast("int").alias("band")).agg(
        count("*").alias("registered"),
        count_if("voted").alias("voted"),
        count_if("outstanding").alias("outstanding"),
        (F.sum(score * col("voted").cast("int")) / 100).alias("expected_dem"),
    )


def party_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[int] = DEFAULT_CUTOFFS,
    election: str | None = None,
) -> DataFrame:
    """Show how each county's party split depends on the score cutoff for undetermined voters."""
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    deduped_ballots = deduplicate_election_ballots(ignoring_precinct(ballots), election)
    return sweep_cutoffs(deduped_ballots, voters, localities, cutoffs)


def sweep_cutoffs(
    deduped_ballots: DataFrame,
    voters: DataFrame,
    localities: DataFrame,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Count votes by party per county and cutoff in a single pass over the ballots.

    A voter is classified as Dem up to some cutoff and never above it, so ballots are aggregated by
    that cutoff and only the county totals are exploded across the cutoffs.
    """
    cutoffs = sorted(set(cutoffs), reverse=True)
    max_dem_cutoff = coalesce(
        *[
            when(party(replace(STANDARD_RULES, score_cutoff=c)) == "Dem", c)
            for c in cutoffs
        ]
    )
    profiles = merge_heavy_ids(build_voter_profiles(voters, dem_up_to=max_dem_cutoff))
    tally = join_profiles(deduped_ballots, profiles, keep=["dem_up_to"])
    party_conditions = {
        "DemVotedCount": "dem_up_to >= Cutoff",
        "RepVotedCount": "party != 'Unknown' AND (dem_up_to IS NULL OR dem_up_to < Cutoff)",
        "UnknownVotedCount": "party = 'Unknown'",
    }
    return (
        with_crosswalk(tally, localities)
        .filter(isnotnull("county_name"))
        .groupBy(col("county_name").alias("CountyName"), "party", "dem_up_to")
        .agg(*weighted_counts({"votes": "voted"}))
        .withColumn("Cutoff", explode(array_literal(cutoffs, "int")))
        .groupBy("CountyName", "Cutoff")
        .agg(*weighted_counts(party_conditions, weight="votes"))
        .withColumn("Margin", col("DemVotedCount") - col("RepVotedCount"))
    )
