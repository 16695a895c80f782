"""Mismatches between the election offices' location names and the voter file or crosswalk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lower,
    struct,
    trim,
)

from earlytally.functions.ballots import is_voted
from earlytally.operators.ranking import first_per_key
from earlytally.operators.similar import fuzzy_match
from earlytally.plans.ballots import (
    ignoring_precinct,
    deduplicate_election_ballots,
    kept_records,
)
from earlytally.plans.voters import get_master_records, with_registration
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables


def geography_mismatch_flows(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Count ballots that are reported in a different county from the one that handled them.

    The voter file determines a ballot's county, so voters who moved cause the totals to differ
    from those of the election offices.
    """
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    deduped_ballots = deduplicate_election_ballots(ignoring_precinct(ballots), election)
    return count_county_flows(deduped_ballots, get_master_records(voters), localities)


def count_county_flows(
    deduped_ballots: DataFrame, master_records: DataFrame, localities: DataFrame
) -> DataFrame:
    """Count records per mismatched office and voter-file county pair, and the net of the reverse flow."""
    county_cols = ["ballot_county", "file_county"]
    county_pair_window = Window.partitionBy(least(*county_cols), greatest(*county_cols))
    crosswalk = deduplicate_localities(localities).withColumnRenamed(
        "county_name", "ballot_county"
    )
    return (
        with_registration(deduped_ballots, master_records, "inner")
        .join(crosswalk, "locality_name")
        .filter("ballot_county != file_county")
        .groupBy(*county_cols)
        .agg(count("*").alias("voter_count"), count_if(is_voted()).alias("voted"))
        .withColumn(
            "net_voters",
            2 * col("voter_count") - F.sum("voter_count").over(county_pair_window),
        )
    )


def deduplicate_localities(localities: DataFrame) -> DataFrame:
    """Deduplicate the crosswalk by non-null locality name, keeping the minimum county name."""
    named_localities = localities.filter(isnotnull("locality_name"))
    return named_localities.groupBy("locality_name").agg(
        F.min("county_name").alias("county_name")
    )


def locality_name_suggestions(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Suggest crosswalk entries for locality spellings that are missing from the crosswalk.

    Without an entry, an office's unmatched ballots have no county.
    """
    return suggest_localities(
        *read_tables(spark, data_dir, "ballots", "localities"), max_edits
    )


def suggest_localities(
    ballots: DataFrame, localities: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match each unknown spelling to the nearest known one, ignoring case and surrounding spaces."""
    normalized_name = lower(trim("locality_name"))
    known_localities = materialize(
        deduplicate_localities(localities).withColumn("entry", normalized_name)
    )
    unknown_localities = materialize(
        ballots.filter(isnotnull("locality_name"))
        .groupBy("locality_name")
        .agg(count("*").alias("record_count"))
        .join(known_localities, "locality_name", "left_anti")
        .withColumn("text", normalized_name)
    )
    candidates = fuzzy_match(unknown_localities, known_localities, max_edits).join(
        known_localities.withColumnRenamed("locality_name", "suggestion"), "entry"
    )
    best_matches = first_per_key(candidates, ["text"], ["distance", "suggestion"])
    return unknown_localities.join(best_matches, "text", "left").select(
        "locality_name", "record_count", "suggestion", "distance", "county_name"
    )


def precinct_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a mapping from each office's precinct spellings to voter-file precincts.

    With this mapping, unmatched ballots can be assigned to an existing precinct instead of being
    grouped separately.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return map_precincts(kept_records(ballots), get_master_records(voters))


def map_precincts(deduped_ballots: DataFrame, master_records: DataFrame) -> DataFrame:
    """Map each spelling to the most common precinct among its matched voters, with that precinct's share."""
    source_cols = ["locality_name", "precinct_name"]
    target_cols = ["file_county", "file_precinct"]
    most_common = F.min(struct((-col("count")).alias("rarity"), *target_cols, "count"))
    return (
        with_registration(deduped_ballots, master_records, "inner")
        .dropna(subset=source_cols + target_cols)
        .groupBy(*source_cols, *target_cols)
        .count()
        .groupBy(*source_cols)
        .agg(most_common.alias("top"), F.sum("count").alias("record_count"))
        .selectExpr(
            *source_cols,
            "top.file_county",
            "top.file_precinct",
            "record_count",
            "top.count / record_count AS agreement",
        )
    )
