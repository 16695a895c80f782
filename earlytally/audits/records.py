"""Record-level ballot audits: dispositions, multiple returns and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat,
    count,
    count_distinct,
    expr,
    greatest,
    isnull,
    lit,
    sha2,
    when,
)

from earlytally.functions.ballots import (
    channel,
    has_id,
    has_receipt,
    is_live,
    is_outstanding,
    is_voted,
    has_election_name,
)
from earlytally.operators.joins import join_null_safe
from earlytally.operators.measures import roll_up
from earlytally.operators.ranking import top_per_key
from earlytally.operators.skew import with_group_aggregates
from earlytally.plans.ballots import (
    VOTER_ELECTION_KEY,
    ignoring_precinct,
    deduplicate_election_ballots,
    kept_records,
)
from earlytally.sources.folder import read_table


def record_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the raw ballot records by why they were dropped or how they are counted.

    Use this to explain why an office's row count differs from the published count.
    """
    return count_record_dispositions(read_table(spark, data_dir, "ballots"))


def count_record_dispositions(ballots: DataFrame) -> DataFrame:
    """Return the `record_count` per election, locality and disposition (`fate`).

    Every live record is first counted as superseded, and those that survive deduplication are
    then reclassified. Ranking the superseded records too would cause skew by sending all records
    with a placeholder id to one task.
    """
    group_cols = ["election_name", "locality_name"]
    drop_reason = (
        when(~has_election_name(), "no_election")
        .when(isnull("ballot_status"), "no_status")
        .when(is_live(), "superseded")
        .otherwise("void")
    )
    retained_disposition = (
        when(is_voted(), "voted")
        .when(has_receipt(), "uncounted")
        .when(is_outstanding(), "outstanding")
        .otherwise("unreturned")
    )
    initial_counts = ballots.select(
        *group_cols, drop_reason.alias("fate"), lit(1).alias("record_count")
    )
    adjustments = (
        kept_records(ignoring_precinct(ballots))
        .withColumn("kept_as", retained_disposition)
        .selectExpr(
            *group_cols,
            "stack(2, 'superseded', -1, kept_as, 1) AS (fate, record_count)",
        )
    )
    disposition_counts = roll_up(
        initial_counts.unionByName(adjustments), [*group_cols, "fate"], ["record_count"]
    )
    return disposition_counts.filter("record_count > 0")


def multiple_return_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple distinct returned ballots in one election.

    Deduplication keeps only one of them, so these conflicts do not appear in any report.
    """
    return find_multiple_returns(read_table(spark, data_dir, "ballots"))


def find_multiple_returns(ballots: DataFrame) -> DataFrame:
    """Return one row per election and id with multiple distinct (channel, receipt date) pairs.

    Distinct aggregations multiply the number of shuffled rows, so they run only on the few ids
    whose receipt dates or channels differ.
    """
    returns = ballots.filter(has_election_name() & has_id() & is_voted())
    aggregates = {
        "first_receipt": F.min("ballot_receipt_date"),
        "last_receipt": F.max("ballot_receipt_date"),
        "by_mail": bool_or(channel() == "Mail"),
        "in_person": bool_or(channel() == "InPerson"),
    }
    return (
        with_group_aggregates(returns, VOTER_ELECTION_KEY, **aggregates)
        .filter("first_receipt < last_receipt OR (by_mail AND in_person)")
        .groupBy("election_name", "identification_number")
        .agg(
            count_distinct(channel(), "ballot_receipt_date").alias("return_count"),
            F.min("first_receipt").alias("first_receipt"),
            F.max("last_receipt").alias("last_receipt"),
            expr("bool_or(by_mail AND in_person) AS both_channels"),
            count_distinct("locality_name").alias("locality_count"),
        )
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: str = "audit-1",
    size: int = 10,
    election: str | None = None,
) -> DataFrame:
    """Sample returned ballots per locality and channel, for checking against office records.

    Each voter's `ticket` is the SHA-256 hash of ``<seed>:<id>``. The smallest hashes are selected,
    so the sample is reproducible and a larger size yields a superset of it.
    """
    deduped = deduplicate_election_ballots(
        ignoring_precinct(read_table(spark, data_dir, "ballots")), election
    )
    return draw_stratified_sample(deduped, seed, size)


def draw_stratified_sample(deduped: DataFrame, seed: str, size: int) -> DataFrame:
    """Sample up to `size` votes per stratum; `weight` is the number of votes each represents."""
    strata_cols = ["locality_name", "channel"]
    votes = deduped.filter(has_id() & is_voted()).select(
        "identification_number",
        "locality_name",
        channel().alias("channel"),
        sha2(concat(lit(f"{seed}:"), "identification_number"), 256).alias("ticket"),
    )
    weights = votes.groupBy(*strata_cols).agg(
        greatest(count("*") / size, lit(1)).alias("weight")
    )
    sample = top_per_key(votes, strata_cols, ["ticket"], size, "draw_no")
    return join_null_safe(sample, weights, strata_cols)
