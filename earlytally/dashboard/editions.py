"""Publish multiple dashboards in one run: one per election, or one per set of counting rules."""

import json
from dataclasses import replace
from datetime import date, datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, row_number

from earlytally.dashboard.refresh import (
    DOCUMENTS,
    Edition,
    publish_dashboard,
    put_in_place,
    read_dashboards,
)
from earlytally.defaults import ELECTION_DAY, NOW, START_DATE
from earlytally.functions.ballots import has_election_name
from earlytally.functions.dates import iso_date
from earlytally.functions.text import safe_folder_name
from earlytally.operators.parallel import run_concurrently
from earlytally.plans.ballots import repartition_by_voter, kept_records
from earlytally.plans.elections import (
    NoElectionError,
    resolve_election,
    filter_by_election,
)
from earlytally.plans.tally import compact_tally, tally_ballots
from earlytally.reports.daily import count_days
from earlytally.reports.precincts import (
    PRECINCT_KEY,
    count_precincts,
    sum_counties,
    sum_state,
)
from earlytally.rules import STANDARD_RULES, Rules
from earlytally.scratch import materialize, resolve_output_dir, get_scratch_dir, stage
from earlytally.sources.folder import read_tables
from earlytally.storage.documents import array_lines, whole_object, write_lines
from earlytally.storage.files import HadoopFileSystem
from earlytally.storage.public import mark_public

# Editions published when no rules file is given: the standard rules, and a variant that gives
# "On Machine" top priority, counts unmarked mail ballots and uses a higher support score cutoff.
DEFAULT_EDITIONS = {
    "standard": STANDARD_RULES,
    "custom": Rules(
        status_order=("On Machine", "Marked", "Pre-Processed", "Unmarked"),
        void_statuses=(*STANDARD_RULES.void_statuses, "Undeliverable"),
        mail_statuses=(*STANDARD_RULES.mail_statuses, "Unmarked"),
        scored_codes=(*STANDARD_RULES.scored_codes, "x"),
        score_cutoff=60.0,
    ),
}

_ELECTION_KEYS = ["election_name"]


def publish_under_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules_file: str | None = None,
    exact_text: bool = False,
    now: datetime = NOW,
    start_date: date = START_DATE,
    election_day: date = ELECTION_DAY,
    source: str = "ballots",
) -> DataFrame:
    """Publish the full dashboard once per set of counting rules, in ``<out_dir>/<edition>``.

    The rules file is a JSON object that maps each edition name to its `Rules` field overrides.
    Unless `exact_text` is set, string comparisons ignore case and trailing spaces, as in many
    source databases. Returns the contents of the published files, with an `edition` column.
    """
    editions = DEFAULT_EDITIONS if rules_file is None else read_rules(rules_file)
    tables = read_tables(spark, data_dir, "ballots", "voters", "localities")
    out_dir = resolve_output_dir(spark, out_dir, "editions")
    base_edition = Edition(
        now, start_date, election_day, source, ignore_case=not exact_text
    )
    for name, rules in editions.items():
        publish_dashboard(
            *tables, f"{out_dir}/{name}", replace(base_edition, rules=rules)
        )
    mark_public(spark, out_dir)
    fields = read_dashboards(spark, [f"{out_dir}/{name}" for name in editions])
    return fields.withColumnRenamed("folder", "edition")


def read_rules(rules_file: str) -> dict[str, Rules]:
    """Load editions from a rules file. Names become folders, so they must be ASCII alphanumeric."""
    editions = json.loads(Path(rules_file).read_text(encoding="utf-8"))
    if not editions or not all(name.isascii() and name.isalnum() for name in editions):
        raise ValueError("name at least one edition, with letters and digits only")
    return {
        name: Rules(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )
        for name, overrides in editions.items()
    }


def publish_election_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
    source: str = "ballots",
    election: str | None = None,
) -> DataFrame:
    """Publish a dashboard for every election, or for one, using the election calendar's dates.

    Each election gets its own folder of five files, and all are computed in one pass. An election
    missing from the calendar has no election day, and its return dates are not adjusted. Returns
    the contents of the published files.
    """
    ballots, voters, localities, calendar = read_tables(
        spark, data_dir, "ballots", "voters", "localities", "elections"
    )
    if election is not None:
        ballots = filter_by_election(ballots, resolve_election(ballots, election))
    elections = (
        ballots.filter(has_election_name())
        .select(*_ELECTION_KEYS)
        .distinct()
        .join(calendar, _ELECTION_KEYS, "left")
    )
    elections, (precincts, votes) = run_concurrently(
        spark,
        # Stage this so Spark knows its size and can avoid shuffling the other side of the joins.
        lambda: stage(
            elections.withColumn("folder", safe_folder_name("election_name"))
        ),
        lambda: _aggregate_elections(ballots, voters, localities),
    )
    if elections.isEmpty():
        raise NoElectionError

    out_dir = resolve_output_dir(spark, out_dir, "election-dashboards")
    mark_public(spark, out_dir)
    with HadoopFileSystem(spark).staging_folder(out_dir) as staging_dir:
        lines = _build_dashboard_lines(elections, precincts, votes, now, source)
        staged_files = write_lines(lines, f"{staging_dir}/parts")
        folders = sorted({name.rpartition(".")[0] for name in staged_files})
        for folder in folders:
            election_files = {
                document: staged_files[f"{folder}.{document}"] for document in DOCUMENTS
            }
            put_in_place(spark, election_files, f"{out_dir}/{folder}")
    fields = read_dashboards(spark, [f"{out_dir}/{folder}" for folder in folders])
    return (
        elections.select("folder", *_ELECTION_KEYS)
        .join(fields, "folder")
        .drop("folder")
    )


def _aggregate_elections(
    ballots: DataFrame, voters: DataFrame, localities: DataFrame
) -> list[DataFrame]:
    """Compute every election's precinct report and its vote tally by day, channel and party.

    Locations and days are aggregated separately. Their combined cardinality is close to the number
    of ballots per task, so partial aggregation would barely reduce the shuffle.
    """
    spark = ballots.sparkSession
    deduped = kept_records(repartition_by_voter(ballots))
    with HadoopFileSystem(spark).staging_folder(get_scratch_dir(spark)) as scratch_dir:
        tally = stage(tally_ballots(deduped, voters, _ELECTION_KEYS), scratch_dir)
        votes = tally.filter("voted").drop(
            "locality_name", "county_name", "precinct_name"
        )
        return run_concurrently(
            spark,
            lambda: materialize(count_precincts(tally, localities, _ELECTION_KEYS)),
            lambda: materialize(compact_tally(votes)),
        )


def _build_dashboard_lines(
    elections: DataFrame,
    precincts: DataFrame,
    votes: DataFrame,
    now: datetime,
    source: str,
) -> DataFrame:
    """Build the output lines for each election's five files, named ``<folder>.<document>``."""

    def file_name_col(document: str) -> Column:
        return concat(safe_folder_name("election_name"), lit(f".{document}")).alias(
            "name"
        )

    def to_single_line(document: str, df: DataFrame, line: Column) -> DataFrame:
        return df.select(
            file_name_col(document), lit(0).alias("place"), line.alias("line")
        )

    def to_array_lines(document: str, df: DataFrame, *order_by: str) -> DataFrame:
        # Each window partition becomes one file, so it holds at most one election's precincts.
        row_index = (
            row_number().over(Window.partitionBy(*_ELECTION_KEYS).orderBy(*order_by))
            - 1
        )
        empty_arrays = to_single_line(
            document, elections.join(df, _ELECTION_KEYS, "left_anti"), lit("[]")
        )
        return array_lines(
            df, file_name_col(document), row_index, df.drop(*_ELECTION_KEYS).columns
        ).unionByName(empty_arrays)

    daily_counts = count_days(
        votes.join(elections, _ELECTION_KEYS),
        col("start_date"),
        now.date(),
        _ELECTION_KEYS,
    )
    summaries = (
        elections.select(*_ELECTION_KEYS)
        .join(sum_state(precincts, _ELECTION_KEYS), _ELECTION_KEYS, "left")
        .fillna(0)
    )
    metadata = {
        "last_updated": lit(f"{now:%Y-%m-%d %H:%M}"),
        "source": lit(source),
        "election_day": iso_date(col("election_day")),
    }
    documents = [
        to_array_lines("precincts", precincts, *PRECINCT_KEY),
        to_array_lines(
            "counties", sum_counties(precincts, _ELECTION_KEYS), "CountyName"
        ),
        to_array_lines("daily", daily_counts, "ReturnDate"),
        to_single_line(
            "summary", summaries, whole_object(summaries.drop(*_ELECTION_KEYS).columns)
        ),
        to_single_line(
            "metadata", elections.withColumns(metadata), whole_object(list(metadata))
        ),
    ]
    return reduce(DataFrame.unionByName, documents)
