"""Data quality checks for input rows that would silently distort the reports."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from earlytally.functions.ballots import channel, has_receipt
from earlytally.functions.voters import valid_score
from earlytally.operators.measures import roll_up
from earlytally.operators.skew import HeavyKeys
from earlytally.rules import STANDARD_RULES
from earlytally.schemas import LONG, TEXT, schema_of
from earlytally.scratch import resolve_output_dir
from earlytally.sources.folder import read_table
from earlytally.storage.tables import Table

# One row per rule and distinct failing record (as JSON); `failed_rows` counts the failing copies.
REVIEW_SCHEMA = schema_of(
    table_name=TEXT, rule_name=TEXT, failed_rows=LONG, record=TEXT
)


def validate_inputs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the three input tables of a refresh and store the failing rows for review.

    Returns the failure count for each rule. A missing column or a type mismatch fails the job.
    """
    table_names = ("ballots", "voters", "localities")
    ballots, voters, localities = (
        read_table(spark, data_dir, n, strict=True) for n in table_names
    )
    review_table = Table(
        spark, resolve_output_dir(spark, out_dir, "review"), REVIEW_SCHEMA
    )
    return validate(ballots, voters, localities, review_table)


def validate(
    ballots: DataFrame, voters: DataFrame, localities: DataFrame, review_table: Table
) -> DataFrame:
    """Overwrite the review table with the failing rows and count them per table and rule."""
    checks = [
        _check_ballots(ballots, localities),
        _check_voters(voters),
        _check_localities(localities),
    ]
    review_table.replace(
        reduce(DataFrame.unionByName, [check.failures() for check in checks])
    )
    return (
        reduce(DataFrame.unionByName, [check.sizes() for check in checks])
        .unionByName(review_table.read(), allowMissingColumns=True)
        .transform(roll_up, ["table_name", "rule_name"], ["failed_rows", "total_rows"])
    )


@dataclass(frozen=True)
class _TableCheck:
    """Validation rules for one table. Each counts the failing `copies` of a `distinct_rows` row."""

    name: str
    table: DataFrame
    distinct_rows: DataFrame
    rules: Mapping[str, Column]

    def failures(self) -> DataFrame:
        """Return this table's failing rows in the review table's schema."""
        failures_by_rule = map_from_arrays(
            lit(list(self.rules)), array(*self.rules.values())
        )
        record = to_json(struct(*self.table.columns), {"ignoreNullFields": "false"})
        return (
            self.distinct_rows.select(
                "*", explode(failures_by_rule).alias("rule_name", "failed_rows")
            )
            .filter("failed_rows > 0")
            .withColumns({"table_name": lit(self.name), "record": record})
            .select(*REVIEW_SCHEMA.names)
        )

    def sizes(self) -> DataFrame:
        """Return the table's row count once per rule, so rules with no failures still appear."""
        return (
            self.table.agg(count("*").alias("total_rows"))
            .withColumn("table_name", lit(self.name))
            .withColumn("rule_name", explode(lit(list(self.rules))))
        )


def _check_ballots(ballots: DataFrame, localities: DataFrame) -> _TableCheck:
    known_localities = localities.select(
        "locality_name", lit(True).alias("is_known")
    ).distinct()
    distinct_rows = _with_row_counts(ballots).join(
        known_localities, "locality_name", "left"
    )
    rules = {
        "bad_id": _count_failures(_is_state_id("identification_number")),
        "no_election": _count_failures(isnotnull("election_name")),
        "no_status": _count_failures(isnotnull("ballot_status")),
        "bad_ongoing": _count_failures(col("ongoing").isin("True", "False")),
        "undated_return": _count_failures(has_receipt() | isnull(channel())),
        "unknown_locality": _count_failures(col("is_known")),
        "repeated_row": col("copies") - 1,
    }
    return _TableCheck("ballots", ballots, distinct_rows, rules)


def _check_voters(voters: DataFrame) -> _TableCheck:
    party_code = col("likely_party")
    rules = {
        "bad_id": _count_failures(_is_state_id("state_file_id")),
        "repeated_key": col("repeats"),
        "no_county": _count_failures(col("county_name") != ""),
        "bad_party": _count_failures(
            party_code.isNull() | party_code.isin(*STANDARD_RULES.party_codes)
        ),
        "bad_score": _count_failures(isnull("dem_support") | isnotnull(valid_score())),
    }
    return _TableCheck(
        "voters", voters, _with_duplicate_counts(voters, "state_file_id"), rules
    )


def _check_localities(localities: DataFrame) -> _TableCheck:
    rules = {
        "repeated_key": col("repeats"),
        "no_county": _count_failures(col("county_name") != ""),
    }
    return _TableCheck(
        "localities",
        localities,
        _with_duplicate_counts(localities, "locality_name"),
        rules,
    )


def _count_failures(is_valid: Column) -> Column:
    return when(is_valid, 0).otherwise(col("copies"))


def _is_state_id(col_name: str) -> Column:
    return col(col_name).rlike(r"\A[0-9]{9}\z")


def _with_row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _with_duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """Add `repeats`: each distinct row's copies, not counting the key's first row (0 if null)."""
    row = struct(*df.columns)
    distinct_rows = HeavyKeys.find(df, [key]).with_aggregates(
        _with_row_counts(df), first_row=F.min(row)
    )
    duplicate_count = col("copies") - (row == col("first_row")).cast("long")
    return distinct_rows.withColumn(
        "repeats", when(isnotnull(key), duplicate_count).otherwise(0)
    )
