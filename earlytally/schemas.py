"""Schemas of the input tables. All columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
# Timestamps are in each office's local time. NTZ keeps the session time zone from shifting dates.
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given nullable columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


BALLOTS_SCHEMA = schema_of(
    identification_number=TEXT,
    election_name=TEXT,
    ballot_status=TEXT,
    ballot_receipt_date=TIMESTAMP_NTZ,
    ongoing=TEXT,
    locality_name=TEXT,
    precinct_name=TEXT,
)
VOTERS_SCHEMA = schema_of(
    state_file_id=TEXT,
    voter_file_id=LONG,
    county_name=TEXT,
    precinct_name=TEXT,
    likely_party=TEXT,
    dem_support=DOUBLE,
)
LOCALITIES_SCHEMA = schema_of(locality_name=TEXT, county_name=TEXT)
ELECTIONS_SCHEMA = schema_of(election_name=TEXT, start_date=DATE, election_day=DATE)
BALLOT_SNAPSHOTS_SCHEMA = extend(schema_of(snapshot_id=LONG), BALLOTS_SCHEMA)
SNAPSHOT_MANIFESTS_SCHEMA = schema_of(
    snapshot_id=LONG, taken_at=TIMESTAMP_NTZ, landed_at=TIMESTAMP_NTZ
)
BALLOT_CHANGES_SCHEMA = extend(
    schema_of(
        change_id=LONG,
        record_id=LONG,
        op=TEXT,
        changed_at=TIMESTAMP_NTZ,
        arrived_at=TIMESTAMP_NTZ,
    ),
    BALLOTS_SCHEMA,
)
VOTER_UPDATES_SCHEMA = extend(
    schema_of(update_id=LONG, op=TEXT, changed_at=TIMESTAMP_NTZ), VOTERS_SCHEMA
)
BALLOT_LINES_SCHEMA = schema_of(line_id=LONG, file_name=TEXT, line_text=TEXT)

INPUT_SCHEMAS = {
    "ballots": BALLOTS_SCHEMA,
    "voters": VOTERS_SCHEMA,
    "localities": LOCALITIES_SCHEMA,
    "elections": ELECTIONS_SCHEMA,
    "ballot_snapshots": BALLOT_SNAPSHOTS_SCHEMA,
    "snapshot_manifests": SNAPSHOT_MANIFESTS_SCHEMA,
    "ballot_changes": BALLOT_CHANGES_SCHEMA,
    "voter_updates": VOTER_UPDATES_SCHEMA,
    "ballot_lines": BALLOT_LINES_SCHEMA,
}
