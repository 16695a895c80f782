"""Audits for ballots with missing or duplicate matches in the lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    ltrim,
    nullif,
    struct,
    trim,
)

from earlytally.functions.ballots import has_id, is_voted
from earlytally.functions.voters import support_score
from earlytally.plans.ballots import ignoring_precinct, deduplicate_election_ballots
from earlytally.sources.folder import read_tables


def unmatched_ballots(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """List ballots with no matching voter, and suggest an id where only the padding differs.

    Unmatched ballots are counted as Unknown. Spreadsheets strip the leading zeros from ids.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return suggest_ids(
        deduplicate_election_ballots(ignoring_precinct(ballots), election), voters
    )


def suggest_ids(deduped: DataFrame, voters: DataFrame) -> DataFrame:
    """Count each unmatched id's matches after normalization, and suggest the match if unique."""
    voter_ids = voters.select("state_file_id").dropna().distinct()
    candidates = voter_ids.groupBy(_normalize_id("state_file_id").alias("core")).agg(
        count("*").alias("candidates"), F.min("state_file_id").alias("candidate")
    )
    return (
        deduped.filter(has_id())
        .join(
            voter_ids, col("identification_number") == col("state_file_id"), "left_anti"
        )
        .withColumn("core", _normalize_id("identification_number"))
        .join(candidates, "core", "left")
        .selectExpr(
            "identification_number",
            "locality_name",
            "coalesce(candidates, 0) AS candidates",
            "CASE WHEN candidates = 1 THEN candidate END AS suggested_id",
        )
    )


def join_fanout_audit(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Find duplicate voter-file and crosswalk join keys that inflate the published counts."""
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    deduped = deduplicate_election_ballots(ignoring_precinct(ballots), election)
    return measure_join_fanout(deduped, voters, localities)


def measure_join_fanout(
    deduped: DataFrame, voters: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return one row per duplicate key that ballots use, with the `extra_voted` it alone causes."""
    duplicate_keys = _find_duplicate_keys(
        "voters", voters.withColumn("dem_support", support_score()), "state_file_id"
    ).unionByName(_find_duplicate_keys("localities", localities, "locality_name"))
    unpivot_expr = (
        "stack(2, 'voters', identification_number, 'localities', locality_name)"
    )
    key_counts = (
        deduped.withColumn("voted", is_voted())
        .selectExpr(f"{unpivot_expr} AS (table_name, lookup_key)", "voted")
        .groupBy("table_name", "lookup_key")
        .agg(count("*").alias("kept_records"), count_if("voted").alias("votes"))
    )
    return (
        duplicate_keys.join(key_counts, ["table_name", "lookup_key"])
        .withColumn("extra_voted", expr("votes * (lookup_rows - 1)"))
        .drop("votes")
    )


def _normalize_id(col_name: str) -> Column:
    """Strip surrounding spaces and leading zeros from an id; return null if the result is empty."""
    return nullif(ltrim(trim(col_name), lit("0")), lit(""))


def _find_duplicate_keys(table_name: str, table: DataFrame, key: str) -> DataFrame:
    value_struct = struct(*table.drop(key).columns)
    return (
        table.filter(isnotnull(key))
        .groupBy(lit(table_name).alias("table_name"), col(key).alias("lookup_key"))
        .agg(
            count("*").alias("lookup_rows"),
            (F.min(value_struct) != F.max(value_struct)).alias("conflicting"),
        )
        .filter("lookup_rows > 1")
    )
