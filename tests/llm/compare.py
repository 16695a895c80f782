"""Helper for comparing a corpus job's result with its SQL definition."""

import duckdb
from pyspark.sql import DataFrame

from earlytally.definitions import load_definition
from tests.compare import assert_same_rows


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that column names and rows match the SQL definition called `name`."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_definition(name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
