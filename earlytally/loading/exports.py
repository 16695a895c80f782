"""Load raw CSV exports of the ballot list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from earlytally.functions.export_lines import (
    strip_line,
    field_value,
    normalize_ongoing_flag,
    parse_receipt_time,
    split_fields,
)
from earlytally.operators.joins import filter_by_keys
from earlytally.schemas import (
    BALLOT_LINES_SCHEMA,
    BALLOTS_SCHEMA,
    LONG,
    TEXT,
    extend,
    schema_of,
)
from earlytally.scratch import resolve_output_dir, stage
from earlytally.sources.folder import read_table
from earlytally.storage.tables import Table

HEADER_PREFIX = "IDENTIFICATION_NUMBER"
SKIPPED_OUTCOMES = ("blank", "header")
QUARANTINED_OUTCOMES = ("bad_fields", "bad_date")


class ExportTables:
    """Target tables for export lines: ballots, organized by election, and the quarantine table."""

    def __init__(self, spark: SparkSession, out_dir: str):
        loaded_schema = extend(schema_of(line_id=LONG, file_name=TEXT), BALLOTS_SCHEMA)
        self.ballots = Table(
            spark, f"{out_dir}/ballots", loaded_schema, stored_by="election_name"
        )
        quarantine_schema = extend(BALLOT_LINES_SCHEMA, schema_of(reason=TEXT))
        self.quarantine = Table(spark, f"{out_dir}/quarantine", quarantine_schema)

    def shares(self, classified: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Pair each target table with the classified lines routed to it."""
        rejected = classified.filter(col("outcome").isin(*QUARANTINED_OUTCOMES))
        return [
            (self.ballots, classified.filter("outcome = 'loaded'")),
            (self.quarantine, rejected.withColumnRenamed("outcome", "reason")),
        ]


def load_ballot_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load raw export lines into a typed ballot table and quarantine malformed lines.

    Returns the outcome of every line, with the stored values. The load is idempotent: each table
    appends only the lines it does not already contain, so rerunning after a partial load is safe.
    """
    classified = stage(classify_lines(read_table(spark, data_dir, "ballot_lines")))
    tables = ExportTables(spark, resolve_output_dir(spark, out_dir, "exports"))
    for table, lines in tables.shares(classified):
        if table.exists():
            existing = filter_by_keys(table.read(), lines, ["line_id"])
            lines = lines.join(existing, "line_id", "left_anti")
        table.append(lines)

    loaded = tables.ballots.read().selectExpr(
        "line_id", "'loaded' AS outcome", *BALLOTS_SCHEMA.names
    )
    rejected = tables.quarantine.read().selectExpr("line_id", "reason AS outcome")
    skipped = classified.filter(col("outcome").isin(*SKIPPED_OUTCOMES)).select(
        "line_id", "outcome"
    )
    return loaded.unionByName(rejected.unionByName(skipped), allowMissingColumns=True)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `outcome` and, for 'loaded' lines, the parsed ballot columns.

    A line with an unparseable receipt date is rejected, because loading the date as null would
    make a returned ballot look outstanding.
    """
    text = col("bare_text")
    raw_fields = {
        name: field_value(col("fields")[i])
        for i, name in enumerate(BALLOTS_SCHEMA.names)
    }
    raw_receipt_date = col("ballot_receipt_date")
    outcome = (
        when(text == "", "blank")
        .when(text.startswith(HEADER_PREFIX), "header")
        .when(isnull("fields"), "bad_fields")
        .when(raw_receipt_date.isNotNull() & isnull("received"), "bad_date")
        .otherwise("loaded")
    )
    parsed_fields = {name: col(name) for name in BALLOTS_SCHEMA.names} | {
        "ballot_receipt_date": col("received"),
        "ongoing": normalize_ongoing_flag(col("ongoing")),
    }
    is_loaded = col("outcome") == "loaded"
    return (
        lines.withColumn("bare_text", strip_line(col("line_text")))
        .withColumn("fields", split_fields(text, len(BALLOTS_SCHEMA)))
        .withColumns(raw_fields)
        .withColumn("received", parse_receipt_time(raw_receipt_date))
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(is_loaded, value) for name, value in parsed_fields.items()}
        )
        .select(*lines.columns, "outcome", *BALLOTS_SCHEMA.names)
    )
