"""Point-in-time states of the ballot list, rebuilt from its change log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from earlytally.defaults import START_DATE, TODAY
from earlytally.functions.ballots import is_outstanding, is_voted
from earlytally.functions.changes import earliest_first, is_delete, latest_first
from earlytally.functions.dates import date_range, timestamp_ntz_literal, clamp_to_start
from earlytally.operators.measures import roll_up
from earlytally.operators.ordered import OrderedGroups
from earlytally.operators.ranking import first_per_key
from earlytally.plans.ballots import VOTER_ELECTION_KEY, ignoring_precinct, kept_records
from earlytally.plans.changes import replay_ballot_changes, drop_deleted
from earlytally.plans.elections import get_active_elections
from earlytally.reports.precincts import report_precincts_by_list, sum_counties
from earlytally.schemas import BALLOTS_SCHEMA
from earlytally.scratch import materialize, resolve_output_dir
from earlytally.sources.folder import read_table, read_tables
from earlytally.storage.tables import Table

DEFAULT_AS_OF = datetime(2026, 3, 30, 7, 0)


def ballot_status_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write and return each ballot record's status history as an SCD Type 2 table.

    A point-in-time status lookup then needs only a filter instead of a replay of the log.
    """
    versions = build_status_versions(read_table(spark, data_dir, "ballot_changes"))
    table = Table(
        spark, resolve_output_dir(spark, out_dir, "status-history"), versions.schema
    )
    table.replace(versions)
    return table.read()


def build_status_versions(changes: DataFrame) -> DataFrame:
    """Return one row per period in which a record existed with the same status and receipt."""
    state = struct(is_delete().alias("deleted"), "ballot_status", "ballot_receipt_date")
    events = changes.select(
        "record_id", "changed_at", "change_id", state.alias("state")
    ).distinct()
    state_changed = expr("state IS DISTINCT FROM previous")
    starts_version = state_changed & ~col("state.deleted")
    return (
        OrderedGroups.of(materialize(events), ["record_id"], earliest_first())
        .with_previous("previous", col("state"))
        .with_running_sum("version_no", starts_version.cast("int"))
        .with_next("valid_to", when(state_changed, col("changed_at")))
        .rows()
        .filter(starts_version)
        .selectExpr(
            "record_id",
            "version_no",
            "state.ballot_status",
            "state.ballot_receipt_date",
            "changed_at AS valid_from",
            "valid_to",
        )
    )


def county_report_as_known(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reproduce the county report as of a past time, with and without late-arriving changes.

    Basis 'known' filters the changes by arrival time, and 'actual' by event time.
    """
    tables = read_tables(spark, data_dir, "ballot_changes", "voters", "localities")
    return report_counties_as_of(*tables, as_of)


def report_counties_as_of(
    changes: DataFrame, voters: DataFrame, localities: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the county report for each `Basis`, using that basis's own active election."""
    changes = ignoring_precinct(changes)
    voters = ignoring_precinct(voters)
    time_cols = {"known": "arrived_at", "actual": "changed_at"}
    bases = [
        when(col(time_col) <= timestamp_ntz_literal(as_of), basis)
        for basis, time_col in time_cols.items()
    ]
    changes_as_of = changes.withColumn("Basis", explode(array(*bases))).filter(
        isnotnull("Basis")
    )
    ballots = materialize(
        replay_ballot_changes(changes_as_of, ["Basis"]).select(
            "Basis", *BALLOTS_SCHEMA.names
        )
    )
    precincts = report_precincts_by_list(
        ballots, "Basis", get_active_elections(ballots, "Basis"), voters, localities
    )
    return sum_counties(precincts, by=["Basis"])


def outstanding_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = START_DATE,
    today: date = TODAY
) -> DataFrame:
    """Count the voters with an outstanding ballot at the end of each day.

    This needs the change log, because the current list does not record when a ballot was issued.
    """
    return count_backlog(
        read_table(spark, data_dir, "ballot_changes"), start_date, today
    )


def count_backlog(changes: DataFrame, start_date: date, today: date) -> DataFrame:
    """Count deduplicated, outstanding and voted records per day, election and locality.

    Records are aggregated by date range first. Only the totals are exploded into days, so the
    ballot list is never replicated per day.
    """
    office_keys = ["election_name", "locality_name"]
    periods = (
        _resolve_voter_periods(
            _build_record_periods(ignoring_precinct(changes), start_date, today)
        )
        .groupBy(*office_keys, "since", "until")
        .agg(
            count("*").alias("kept_records"),
            count_if(is_outstanding()).alias("outstanding"),
            count_if(is_voted()).alias("voted"),
        )
    )
    daily_counts = periods.withColumn(
        "as_of_day", explode(date_range(col("since"), col("until")))
    )
    return roll_up(
        daily_counts,
        ["as_of_day", *office_keys],
        ["kept_records", "outstanding", "voted"],
    )


def _build_record_periods(
    changes: DataFrame, start_date: date, today: date
) -> DataFrame:
    """Return each record's end-of-day states, valid from `since` to `until` (exclusive)."""
    day = clamp_to_start(to_date("changed_at"), lit(start_date))
    dated_changes = changes.withColumn("since", day).filter(col("since") < today)
    # Keeping one row per record and day bounds each window partition by the number of days.
    latest_per_day = first_per_key(
        dated_changes, ["record_id", "since"], latest_first()
    )
    next_change_day = lead("since").over(
        Window.partitionBy("record_id").orderBy("since")
    )
    return drop_deleted(
        latest_per_day.withColumn("until", coalesce(next_change_day, lit(today)))
    )


def _resolve_voter_periods(periods: DataFrame) -> DataFrame:
    """Split each voter's periods into non-overlapping intervals and keep one record for each."""
    # Keeping one row per voter and date range bounds this window's partitions as well.
    candidates = kept_records(periods, [*VOTER_ELECTION_KEY, "since", "until"])
    voter_window = Window.partitionBy(*VOTER_ELECTION_KEY)
    boundaries = array_union(
        collect_set("since").over(voter_window), collect_set("until").over(voter_window)
    )
    intervals = (
        candidates.withColumn("turns", sort_array(boundaries))
        .selectExpr("*", "posexplode(turns) AS (turn_no, turn)")
        .filter("since <= turn AND turn < until")
        .selectExpr(
            *BALLOTS_SCHEMA.names, "turn AS since", "turns[turn_no + 1] AS until"
        )
    )
    return kept_records(intervals, [*VOTER_ELECTION_KEY, "since"])
