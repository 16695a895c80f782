"""Precinct-level report and its county and statewide rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull

from earlytally.functions.text import fold_text
from earlytally.operators.measures import roll_up, sum_columns, weighted_counts
from earlytally.plans.ballots import VOTER_KEY, ignoring_precinct, kept_records
from earlytally.plans.tally import tally_ballots, tally_election, with_crosswalk
from earlytally.rules import STANDARD_RULES, Rules
from earlytally.schemas import LONG, TEXT, extend, schema_of
from earlytally.sources.folder import read_tables

# Output columns, in order, mapped to the predicate that selects their tally rows. Channel counts
# do not require a receipt date, so their sum can exceed VotedCount.
_COUNT_CONDITIONS = {
    "DemVotedCount": "voted AND party = 'Dem'",
    "RepVotedCount": "voted AND party = 'Rep'",
    "UnknownVotedCount": "voted AND party = 'Unknown'",
    "InPersonCount": "channel = 'InPerson'",
    "MailCount": "channel = 'Mail'",
    "InPersonDem": "channel = 'InPerson' AND party = 'Dem'",
    "InPersonRep": "channel = 'InPerson' AND party = 'Rep'",
    "MailDem": "channel = 'Mail' AND party = 'Dem'",
    "MailRep": "channel = 'Mail' AND party = 'Rep'",
    "DemOutCount": "outstanding AND party = 'Dem'",
    "RepOutCount": "outstanding AND party = 'Rep'",
    "UnknownOutCount": "outstanding AND party = 'Unknown'",
    "VotedCount": "voted",
    "OutCount": "outstanding",
}
COUNT_COLUMNS = ("TotalMatchedVoters", *_COUNT_CONDITIONS)
PRECINCT_KEY = ("CountyName", "PrecinctName")

COUNTS_SCHEMA = schema_of(**dict.fromkeys(COUNT_COLUMNS, LONG))
COUNTY_SCHEMA = extend(schema_of(CountyName=TEXT), COUNTS_SCHEMA)
PRECINCT_SCHEMA = extend(schema_of(CountyName=TEXT, PrecinctName=TEXT), COUNTS_SCHEMA)


def precinct_report(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Count returned and outstanding ballots per precinct, by party and channel.

    This is the main report. It covers the active election unless `election` is specified.
    """
    return load_precinct_report(spark, data_dir, election).orderBy(*PRECINCT_KEY)


def county_report(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Roll the precinct report up to one row per county."""
    return sum_counties(load_county_level_report(spark, data_dir, election)).orderBy(
        "CountyName"
    )


def statewide_summary(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Aggregate the precinct report into statewide totals for the dashboard's summary cards."""
    return sum_state(load_precinct_report(spark, data_dir, election))


def precinct_report_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precinct report with a collation that ignores case and trailing spaces.

    Compare it with the exact-match report to measure the impact of variants such as 'MARKED'.
    """
    tables = read_tables(spark, data_dir, "ballots", "voters", "localities")
    precincts = report_precincts(*map(fold_text, tables), rules=STANDARD_RULES.folded())
    return precincts.orderBy(*PRECINCT_KEY)


def load_precinct_report(
    spark: SparkSession, data_dir: str, election: str | None = None
) -> DataFrame:
    """Build the unsorted precinct report from the input tables in `data_dir`."""
    tables = read_tables(spark, data_dir, "ballots", "voters", "localities")
    return report_precincts(*tables, election=election)


def load_county_level_report(
    spark: SparkSession, data_dir: str, election: str | None = None
) -> DataFrame:
    """Build a cheaper `load_precinct_report` with one row per county, including the null county."""
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    return report_precincts(
        *map(ignoring_precinct, (ballots, voters)), localities, election
    )


def report_precincts(
    ballots: DataFrame,
    voters: DataFrame,
    localities: DataFrame,
    election: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build the unsorted precinct report for one election, defaulting to the active one."""
    return count_precincts(tally_election(ballots, voters, election, rules), localities)


def report_precincts_by_list(
    ballot_lists: DataFrame,
    list_key: str,
    elections: DataFrame,
    voters: DataFrame,
    localities: DataFrame,
) -> DataFrame:
    """Build precinct reports for multiple ballot lists, each filtered to its own election."""
    election_ballots = ballot_lists.join(
        elections, [list_key, "election_name"], "left_semi"
    )
    deduped = kept_records(election_ballots, [*VOTER_KEY, list_key])
    return count_precincts(
        tally_ballots(deduped, voters, keep=[list_key]), localities, by=[list_key]
    )


def count_precincts(
    tally: DataFrame, localities: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate `COUNT_COLUMNS` and any `extra_aggs` by county and precinct, keeping null keys."""
    return (
        with_crosswalk(tally, localities)
        .withColumnsRenamed(
            {"county_name": "CountyName", "precinct_name": "PrecinctName"}
        )
        .groupBy(*by, *PRECINCT_KEY)
        .agg(
            F.sum("matched").alias("TotalMatchedVoters"),
            *weighted_counts(_COUNT_CONDITIONS),
            *extra_aggs,
        )
    )


def sum_counties(precincts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts by county. Null counties are excluded here but included in state totals."""
    return roll_up(
        precincts.filter(isnotnull("CountyName")), [*by, "CountyName"], COUNT_COLUMNS
    )


def sum_state(precincts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return statewide totals with county and precinct row counts; all zeros for empty input."""
    return precincts.groupBy(*by).agg(
        *sum_columns(COUNT_COLUMNS),
        count_distinct("CountyName").alias("CountyCount"),
        count("*").alias("PrecinctCount"),
    )
