"""Tests for reading file and database sources whose schema differs from the declared schema."""

import json
import uuid
from contextlib import closing
from datetime import date, datetime

import pytest
from earlytally.schemas import BALLOTS_SCHEMA, VOTERS_SCHEMA
from earlytally.sources.conform import conform
from earlytally.sources.folder import read_table
from tests import worked_example as example
from tests.made_up import write_tables


@pytest.fixture
def with_ballots(spark, example_dir, tmp_path):
    """Return a function that writes the example dataset with a projection applied to ballots."""

    def write(*select_exprs: str) -> str:
        ballots = read_table(spark, example_dir, "ballots").selectExpr(*select_exprs)
        ballots.write.parquet(f"{tmp_path}/ballots.parquet")
        return write_tables(
            tmp_path, voters=example.VOTERS, localities=example.LOCALITIES
        )

    return write


@pytest.mark.parametrize(
    "receipt", ["2026-03-06", "2026-03-06T00:00:00.000", date(2026, 3, 6)]
)
def test_conform_normalizes_column_names_and_casts_types(spark, receipt):
    column_names = ["unused", *map(str.upper, BALLOTS_SCHEMA.names)]
    ballots = spark.createDataFrame(
        [(1, "07", "e", "s", receipt, True, "l", "p")], column_names
    )
    conformed = conform(ballots, BALLOTS_SCHEMA, "ballots")
    assert conformed.schema == BALLOTS_SCHEMA
    assert conformed.collect() == [
        ("07", "e", "s", datetime(2026, 3, 6), "True", "l", "p")
    ]


def create_embedded_database(spark, tables: dict[str, list[tuple]]) -> str:
    """Create an in-memory Derby database in the Spark JVM (no server or port); return its URL."""

    def to_sql_literal(value) -> str:
        if value is None:
            return "NULL"
        return str(value) if isinstance(value, int | float) else f"'{value}'"

    java = spark.sparkContext._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    with closing(
        java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        statement = connection.createStatement()
        for table_ddl, rows in tables.items():
            statement.execute(
                f"CREATE TABLE {table_ddl.replace('TEXT', 'VARCHAR(99)')}"
            )
            for row in rows:
                values = ", ".join(map(to_sql_literal, row))
                statement.execute(
                    f"INSERT INTO {table_ddl.split()[0]} VALUES ({values})"
                )
    return url
