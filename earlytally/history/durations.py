"""How long voters take to return a ballot, and offices to enter and process it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    desc,
    expr,
    isnotnull,
    lit,
    product,
    struct,
    to_date,
    when,
)

from earlytally.functions.ballots import has_receipt, receipt_day
from earlytally.functions.changes import earliest_first, is_delete, is_mail_issued
from earlytally.operators.joins import join_null_safe
from earlytally.operators.measures import weighted_counts
from earlytally.operators.ordered import OrderedGroups
from earlytally.operators.quantiles import exact_percentiles
from earlytally.operators.ranking import first_per_key
from earlytally.operators.skew import left_join_skewed
from earlytally.scratch import materialize
from earlytally.sources.folder import read_table


def mail_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of mail ballots still outstanding, by days since they were issued.

    Using only returned ballots would underestimate return times, so this is a Kaplan-Meier curve
    in which unreturned ballots are right-censored at the end of the log.
    """
    return estimate_return_curve(read_table(spark, data_dir, "ballot_changes"))


def estimate_return_curve(changes: DataFrame) -> DataFrame:
    """Return one row per election and observed number of days from issue to return or censoring."""
    (last_day,) = changes.agg(to_date(F.max("changed_at"))).first()
    log_position = struct("changed_at", "change_id")
    issues = first_per_key(
        changes.filter(is_mail_issued()), ["record_id"], earliest_first()
    ).select("record_id", "election_name", log_position.alias("issue"))
    receipts = _filter_with_receipt(changes).select(
        "record_id", log_position.alias("receipt")
    )
    observations = (
        left_join_skewed(issues, receipts, ["record_id"])
        .groupBy(
            "record_id", "election_name", to_date("issue.changed_at").alias("issued_on")
        )
        .agg(
            expr(
                "min(date(receipt.changed_at)) FILTER (WHERE receipt > issue) AS returned_on"
            )
        )
    )
    duration_days = date_diff(coalesce("returned_on", lit(last_day)), "issued_on")
    election_window = Window.partitionBy("election_name")
    at_risk = F.sum("ended").over(election_window.orderBy(desc("days_since_issue")))
    conditional_survival = expr("1 - returned / at_risk")
    return (
        observations.groupBy("election_name", duration_days.alias("days_since_issue"))
        .agg(count("*").alias("ended"), count("returned_on").alias("returned"))
        .withColumn("at_risk", at_risk)
        .select(
            "election_name",
            "days_since_issue",
            "at_risk",
            "returned",
            expr("ended - returned AS censored"),
            product(conditional_survival)
            .over(election_window.orderBy("days_since_issue"))
            .alias("still_out"),
        )
    )


def entry_lag_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days each office takes to enter a returned ballot.

    The lag indicates how many of the latest days in the daily trend are still incomplete.
    """
    return measure_entry_lag(read_table(spark, data_dir, "ballot_changes"))


def measure_entry_lag(changes: DataFrame) -> DataFrame:
    """Compute the median and p95 lag per locality. Postdated receipts are counted separately."""
    lag = date_diff(to_date("changed_at"), receipt_day())
    first_entries = first_per_key(
        _filter_with_receipt(changes), ["record_id"], earliest_first()
    )
    lag_counts = materialize(
        first_entries.groupBy("locality_name", lag.alias("lag")).count()
    )
    record_counts = lag_counts.groupBy("locality_name").agg(
        *weighted_counts(
            {"record_count": "true", "postdated": "lag < 0"}, weight="count"
        )
    )
    percentiles = exact_percentiles(
        lag_counts.filter("lag >= 0"),
        ["locality_name"],
        "lag",
        {"median_days": 50, "p95_days": 95},
    )
    return join_null_safe(
        record_counts, percentiles.drop("count"), ["locality_name"], "left"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ballot status transitions, with the mean time spent in the previous status.

    This shows processing bottlenecks, and how many ballots that need a cure end up counted.
    """
    return count_transitions(read_table(spark, data_dir, "ballot_changes"))


def count_transitions(changes: DataFrame) -> DataFrame:
    """Return one row per election and transition. Deletes are `removed` and have no `to_status`."""
    state = struct(
        is_delete().alias("removed"),
        when(~is_delete(), col("ballot_status")).alias("status"),
    )
    events = changes.withColumn("state", state).select(
        "record_id", "changed_at", "change_id", "election_name", "state"
    )
    state_changed = expr("state IS DISTINCT FROM previous")
    return (
        OrderedGroups.of(
            materialize(events.distinct()), ["record_id"], earliest_first()
        )
        .with_previous("previous", col("state"))
        .with_next("next", when(state_changed, struct("changed_at", "state")))
        .rows()
        .filter(state_changed & ~col("state.removed") & isnotnull("next"))
        .selectExpr(
            "election_name",
            "state.status AS from_status",
            "next.state.status AS to_status",
            "next.state.removed",
            "CAST(next.changed_at - changed_at AS DECIMAL(20, 6)) AS seconds",
        )
        .groupBy("election_name", "from_status", "to_status", "removed")
        .agg(
            expr("count(*) AS moves"), expr("avg(double(seconds)) / 3600 AS mean_hours")
        )
    )


def _filter_with_receipt(changes: DataFrame) -> DataFrame:
    return changes.filter(has_receipt() & ~is_delete())
