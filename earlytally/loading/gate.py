"""Data quality gate that decides which snapshots can be published without manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, lit, when

from earlytally.plans.ballots import ignoring_precinct
from earlytally.plans.elections import get_active_elections
from earlytally.reports.precincts import report_precincts_by_list
from earlytally.scratch import materialize, resolve_output_dir
from earlytally.sources.folder import read_tables
from earlytally.storage.tables import Table


def gate_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    allowed_percent: int = 5,
    allowed_ballots: int = 10,
) -> DataFrame:
    """Reject each snapshot in which a county's returns dropped since the last passing snapshot.

    A drop counts only if it exceeds both thresholds. Snapshots with no election are also rejected.
    Writes and returns the ``verdicts`` table; ``fallen_counties`` records the baseline and current
    count for every drop.
    """
    snapshots, voters, localities = read_tables(
        spark, data_dir, "ballot_snapshots", "voters", "localities"
    )
    snapshots = ignoring_precinct(snapshots)
    voters = ignoring_precinct(voters)
    elections = get_active_elections(snapshots, "snapshot_id")
    reports = report_precincts_by_list(
        snapshots, "snapshot_id", elections, voters, localities
    )
    counts = materialize(reports.select("snapshot_id", "CountyName", "VotedCount"))
    validated, county_drops = validate_snapshots(
        elections, counts, allowed_percent, allowed_ballots
    )
    totals = counts.groupBy("snapshot_id").agg(F.sum("VotedCount").alias("voted"))
    verdicts = (
        snapshots.select("snapshot_id")
        .distinct()
        .join(validated, "snapshot_id", "left")
        .join(totals, "snapshot_id", "left")
        .selectExpr(
            "snapshot_id",
            "election_name",
            "coalesce(voted, 0) AS voted",
            "baseline_id",
            "coalesce(fallen_counties, 0) AS fallen_counties",
            "fallen_counties <=> 0 AS passed",
        )
    )
    out_dir = resolve_output_dir(spark, out_dir, "snapshot-gate")
    Table(spark, f"{out_dir}/fallen_counties", county_drops.schema).replace(
        county_drops
    )
    verdicts_table = Table(spark, f"{out_dir}/verdicts", verdicts.schema)
    verdicts_table.replace(verdicts)
    return verdicts_table.read()


def validate_snapshots(
    elections: DataFrame, counts: DataFrame, allowed_percent: int, allowed_ballots: int
) -> tuple[DataFrame, DataFrame]:
    """Return the snapshots with `baseline_id` and `fallen_counties`, and the per-county drops.

    A snapshot's baseline depends on which earlier snapshots passed. Each iteration assumes that
    all remaining snapshots pass, then finds and rejects the first failure in each election. This
    takes one iteration per rejected snapshot of an election, plus a final one.
    """
    election_window = Window.partitionBy("election_name").orderBy("snapshot_id")
    baseline_counts = counts.filter(isnotnull("CountyName")).toDF(
        "baseline_id", "CountyName", "baseline"
    )
    decrease = col("baseline") - col("VotedCount")
    exceeds_thresholds = (decrease > allowed_ballots) & (
        100 * decrease > allowed_percent * col("baseline")
    )
    validated = elections.withColumn("held", lit(False))
    while True:
        passed_id = when(~col("held"), col("snapshot_id"))
        baseline_id = F.max(passed_id).over(
            election_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        pairs = validated.select(
            "snapshot_id", "election_name", "held", baseline_id.alias("baseline_id")
        )
        county_drops = (
            pairs.join(baseline_counts, "baseline_id")
            .join(counts, ["snapshot_id", "CountyName"], "left")
            .fillna({"VotedCount": 0})
            .filter(exceeds_thresholds)
            .select(
                "snapshot_id", "baseline_id", "CountyName", "baseline", "VotedCount"
            )
        )
        is_new_failure = expr("fallen_counties > 0 AND NOT held")
        validated = materialize(
            pairs.join(
                county_drops.groupBy("snapshot_id").count(), "snapshot_id", "left"
            )
            .withColumn("fallen_counties", coalesce("count", lit(0)))
            .withColumn(
                "fails_first",
                is_new_failure & (count_if(is_new_failure).over(election_window) == 1),
            )
            .withColumn("held", col("held") | col("fails_first"))
        )
        if validated.filter("fails_first").isEmpty():
            return validated, county_drops.withColumnRenamed(
                "baseline", "BaselineVotedCount"
            )
