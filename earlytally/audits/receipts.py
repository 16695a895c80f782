"""Audits for implausible receipt dates and multi-day reporting gaps."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from earlytally.defaults import START_DATE, TODAY
from earlytally.functions.ballots import is_voted, receipt_day
from earlytally.functions.lookup import array_literal
from earlytally.operators.small import collect_bounded
from earlytally.plans.ballots import (
    ignoring_precinct,
    deduplicate_election_ballots,
    kept_records,
)
from earlytally.scratch import materialize
from earlytally.sources.folder import read_table, read_tables


def receipt_date_audit(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Show which offices record returns before voting opens, after election day or in the future.

    These dates distort the daily trend, and a future date can change which election is active.
    """
    ballots, elections = read_tables(spark, data_dir, "ballots", "elections")
    return summarize_receipt_timing(
        kept_records(ignoring_precinct(ballots)), elections, today
    )


def summarize_receipt_timing(
    deduped: DataFrame, elections: DataFrame, today: date
) -> DataFrame:
    """Count votes per election, locality and `timing`, with the first and last receipt dates."""
    receipt_date = receipt_day()
    timing = (
        when(receipt_date > today, "future")
        .when(receipt_date == today, "today")
        .when(isnull("election_day"), "no_calendar")
        .when(receipt_date < col("start_date"), "before_start")
        .when(receipt_date > col("election_day"), "after_election")
        .otherwise("in_window")
    )
    return (
        deduped.filter(is_voted())
        .join(elections, "election_name", "left")
        .groupBy("election_name", "locality_name", timing.alias("timing"))
        .agg(
            count("*").alias("voted"),
            F.min("ballot_receipt_date").alias("first_receipt"),
            F.max("ballot_receipt_date").alias("last_receipt"),
        )
    )


def reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = START_DATE,
    today: date = TODAY,
    min_days: int = 3,
    election: str | None = None,
) -> DataFrame:
    """Find runs of consecutive days on which an office recorded no returns.

    A gap with many `expected` returns and a spike on the next day indicates a processing backlog
    rather than low activity.
    """
    deduped = deduplicate_election_ballots(
        ignoring_precinct(read_table(spark, data_dir, "ballots")), election
    )
    return find_receipt_gaps(deduped, start_date, today, min_days)


def find_receipt_gaps(
    deduped: DataFrame, start_date: date, today: date, min_days: int
) -> DataFrame:
    """Find each locality's gaps of at least `min_days` days from `start_date` through yesterday."""
    num_days = max((today - start_date).days, 0)
    daily_counts = materialize(
        deduped.filter(is_voted() & isnotnull("locality_name"))
        .filter(receipt_day().between(start_date, today - timedelta(days=1)))
        .groupBy(
            "locality_name", date_diff(receipt_day(), lit(start_date)).alias("day")
        )
        .count()
    )
    statewide_counts = dict(
        collect_bounded(
            daily_counts.groupBy("day").agg(F.sum("count")), num_days, "days"
        )
    )
    prefix_sums = list(
        accumulate((statewide_counts.get(day, 0) for day in range(num_days)), initial=0)
    )
    prefix_sums_col = array_literal(prefix_sums, "long")

    locality_window = Window.partitionBy("locality_name")
    # Each day with returns closes the preceding gap; the last one also opens a trailing gap.
    gaps_expr = f"stack(2, previous + 1, day, count, day + 1, if(is_last, {num_days}, NULL), NULL)"
    return (
        daily_counts.withColumns(
            {
                "previous": lag("day", default=-1).over(locality_window.orderBy("day")),
                "is_last": col("day") == F.max("day").over(locality_window),
                "share": F.sum("count").over(locality_window) / prefix_sums[-1],
            }
        )
        .selectExpr(
            "locality_name",
            "share",
            f"{gaps_expr} AS (first, after, next_day_returned)",
        )
        .filter(col("after") - col("first") >= min_days)
        .select(
            "locality_name",
            date_add(lit(start_date), "first").alias("gap_start"),
            date_add(lit(start_date), col("after") - 1).alias("gap_end"),
            expr("bigint(after - first) AS gap_days"),
            (
                (get(prefix_sums_col, "after") - get(prefix_sums_col, "first"))
                * col("share")
            ).alias("expected"),
            "next_day_returned",
        )
    )
