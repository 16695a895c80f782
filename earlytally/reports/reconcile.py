"""Reconciliation of totals across the published reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from earlytally.defaults import START_DATE, TODAY
from earlytally.operators.measures import roll_up, weighted_counts
from earlytally.plans.tally import compact_tally, tally_election, with_crosswalk
from earlytally.reports.daily import count_days
from earlytally.reports.precincts import count_precincts, sum_counties, sum_state
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables

RECONCILIATION_METRICS = (
    "state_voted",
    "county_voted",
    "no_county_voted",
    "channel_total",
    "undated_channel",
    "daily_voted",
    "held_back",
    "crosswalk_extra",
)
INVARIANTS = (
    "state_voted = county_voted + no_county_voted",
    "state_voted = channel_total - undated_channel",
    "state_voted = daily_voted + held_back + crosswalk_extra",
)


class ReconciliationError(RuntimeError):
    """Raised when report totals differ in a way that the known causes do not explain."""


def reconcile_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    election: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Reconcile the statewide, county, channel and daily totals.

    Run this before publishing. It raises `ReconciliationError` on any unexplained discrepancy.
    """
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    tally = materialize(compact_tally(tally_election(ballots, voters, election)))
    precincts = count_precincts(tally, localities)
    return reconcile(
        precincts, count_days(tally, START_DATE, today), tally, localities, today
    )


def reconcile(
    precincts: DataFrame,
    daily_counts: DataFrame,
    tally: DataFrame,
    localities: DataFrame,
    today: date,
) -> DataFrame:
    """Return one row of `RECONCILIATION_METRICS`, validated against `INVARIANTS`.

    Totals come from the reports; the known discrepancies are recomputed from the tally.
    """
    pre_crosswalk_conditions = {
        "held_back": f"voted AND receipt_day >= DATE '{today}'",
        "votes": "voted",
    }
    post_crosswalk_conditions = {
        "no_county_voted": "voted AND county_name IS NULL",
        "undated_channel": "channel IS NOT NULL AND receipt_day IS NULL",
        "crosswalk_extra": "voted",
    }
    metric_rows = sum_state(precincts).selectExpr(
        "VotedCount AS state_voted", "InPersonCount + MailCount AS channel_total"
    )
    for partial_metrics in (
        sum_counties(precincts).selectExpr("VotedCount AS county_voted"),
        daily_counts.selectExpr("TotalReturned AS daily_voted"),
        with_crosswalk(tally, localities).agg(
            *weighted_counts(post_crosswalk_conditions)
        ),
        tally.agg(*weighted_counts(pre_crosswalk_conditions)).selectExpr(
            "held_back", "-votes AS crosswalk_extra"
        ),
    ):
        metric_rows = metric_rows.unionByName(partial_metrics, allowMissingColumns=True)

    metrics = materialize(roll_up(metric_rows, [], RECONCILIATION_METRICS))
    result = metrics.select(
        struct(*RECONCILIATION_METRICS), *map(expr, INVARIANTS)
    ).first()
    violations = [
        invariant
        for invariant, passed in zip(INVARIANTS, result[1:], strict=True)
        if not passed
    ]
    if violations:
        raise ReconciliationError(
            f"{'; '.join(violations)} does not hold for {result[0].asDict()}"
        )
    return metrics
