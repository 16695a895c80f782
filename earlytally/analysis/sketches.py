"""Approximate aggregates from sketches: fixed-size summaries built per task before any shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from earlytally.functions.ballots import has_id, is_voted, has_election_name
from earlytally.functions.lookup import lookup
from earlytally.functions.voters import valid_score
from earlytally.operators.measures import roll_up
from earlytally.operators.small import literal_frame
from earlytally.plans.ballots import filter_live_records
from earlytally.plans.voters import build_electorate
from earlytally.schemas import TEXT, schema_of
from earlytally.scratch import resolve_output_dir, stage
from earlytally.sources.folder import read_table, read_tables
from earlytally.storage.tables import Table

# With 2**14 entries, a distinct count has a standard error of about 0.8%.
_SKETCH_LOG_SIZE = 14
# A frequent-items sketch of this size has a count error below 0.03% of all rows.
_MAX_TRACKED_IDS = 12_000
# Sketches are first merged in this many groups, so that no single task has to merge them all.
_NUM_MERGE_GROUPS = 256
# The rank error of a quantile is at most 0.1% of the group size.
_QUANTILE_ACCURACY = 1_000

SUMMARY_SCHEMA = schema_of(election_name=TEXT, locality_name=TEXT, voters=BinaryType())


def approx_distinct_voters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct voters per election and locality, with subtotals and a grand total.

    One HyperLogLog sketch per election and locality is stored, so that any other combination
    can be estimated later without rescanning the ballots.
    """
    sketch_table = Table(
        spark, resolve_output_dir(spark, out_dir, "voter-summaries"), SUMMARY_SCHEMA
    )
    sketch_table.replace(build_voter_sketches(read_table(spark, data_dir, "ballots")))
    return estimate_voters(sketch_table.read())


def build_voter_sketches(ballots: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of ids with a live record, per election and locality."""
    return (
        filter_live_records(ballots.filter(has_id()))
        .groupBy("election_name", "locality_name", _merge_group())
        .agg(hll_sketch_agg(_hashed_id(), _SKETCH_LOG_SIZE).alias("voters"))
        .groupBy("election_name", "locality_name")
        .agg(hll_union_agg("voters").alias("voters"))
    )


def estimate_voters(sketches: DataFrame) -> DataFrame:
    """Merge sketches into a `voter_estimate` at each of four grains."""
    group_keys = ["election_name", "locality_name"]
    grains = {0b00: "both", 0b01: "election", 0b10: "locality", 0b11: "total"}
    estimates = sketches.cube(*group_keys).agg(
        lookup(grouping_id().cast("int"), grains, "string").alias("grain"),
        hll_sketch_estimate(hll_union_agg("voters")).alias("voter_estimate"),
    )
    # A cube over empty input returns no rows, but the total row must always be present.
    total_row = literal_frame(
        sketches.sparkSession, schema_of(grain=TEXT), [("total",)]
    )
    combined = estimates.unionByName(total_row, allowMissingColumns=True)
    return roll_up(combined, ["grain", *group_keys], ["voter_estimate"])


def approx_election_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many early voters any two elections share, without joining their ballots."""
    return estimate_overlap(read_table(spark, data_dir, "ballots"))


def estimate_overlap(ballots: DataFrame) -> DataFrame:
    """Build one theta sketch per election, then estimate each pair's union and intersection."""
    sketches = stage(
        ballots.filter(has_election_name() & has_id() & is_voted())
        .groupBy("election_name", _merge_group())
        .agg(theta_sketch_agg(_hashed_id(), _SKETCH_LOG_SIZE).alias("voters"))
        .groupBy("election_name")
        .agg(theta_union_agg("voters", _SKETCH_LOG_SIZE).alias("voters"))
    )
    num_partitions = ballots.sparkSession.sparkContext.defaultParallelism
    union_size = theta_sketch_estimate(theta_union("a", "b", _SKETCH_LOG_SIZE))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.toDF("election_a", "a")
        .repartition(num_partitions, "election_a")
        .join(sketches.toDF("election_b", "b"), col("election_a") < col("election_b"))
        .select(
            "election_a",
            "election_b",
            union_size.alias("in_either"),
            intersection_size.alias("in_both"),
        )
        .withColumn("in_both", least("in_both", "in_either"))
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Compare the support scores of voters who have voted, are outstanding or neither."""
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return estimate_score_quantiles(build_electorate(ballots, voters, election))


def estimate_score_quantiles(electorate: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per county and voting status."""
    voting_status = when(col("voted"), "voted").when(col("outstanding"), "outstanding")
    quantiles = percentile_approx("dem_support", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        electorate.filter(isnotnull(valid_score()))
        .groupBy("county_name", voting_status.otherwise("other").alias("standing"))
        .agg(count("*").alias("voter_count"), quantiles.alias("at"))
        .selectExpr("* EXCEPT (at)", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90")
    )


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder ids shared by many records, which deduplication treats as one voter each.

    Among rows with an id, every id with a frequency of at least 0.2% is listed, and none below 0.1%.
    """
    return estimate_frequent_ids(read_table(spark, data_dir, "ballots"))


def estimate_frequent_ids(ballots: DataFrame) -> DataFrame:
    """Return ids whose `row_estimate` is at least 0.15% of the rows with an id, in a single pass."""
    min_frequency = 0.0015
    accumulate_sql = (
        f"approx_top_k_accumulate(identification_number, {_MAX_TRACKED_IDS})"
    )
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS})"
    return (
        ballots.filter(has_id())
        .groupBy(_merge_group())
        .agg(expr(f"{accumulate_sql} AS sketch"), count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
        .groupBy(lit("all"))
        .agg(expr(f"{combine_sql} AS sketch"), F.sum("rows").alias("rows"))
        .selectExpr(
            "rows", f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_IDS}))"
        )
        .filter(col("count") >= col("rows") * min_frequency)
        .selectExpr("item AS identification_number", "count AS row_estimate")
    )


def _hashed_id() -> Column:
    """Hash the id to a long, because sketches ignore the empty string, which is a valid id."""
    return xxhash64("identification_number")


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS)).alias("merge_group")
