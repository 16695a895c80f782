"""Dashboard tables, filtered by county or search text, with a total row pinned on top."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, explode, lit

from earlytally.functions.lookup import array_literal
from earlytally.functions.text import matches_search
from earlytally.operators.measures import roll_up
from earlytally.operators.ordered import with_row_number
from earlytally.operators.small import literal_frame
from earlytally.reports.precincts import (
    COUNT_COLUMNS,
    load_precinct_report,
    load_county_level_report,
    sum_counties,
)
from earlytally.schemas import TEXT, schema_of
from earlytally.scratch import materialize

DEFAULT_COUNTY = "Brelamoor"
DEFAULT_COUNTY_SEARCHES = ("OR", "PEÑA", "(city", "%", "")
DEFAULT_PRECINCT_SEARCHES = (
    ("Brelamoor", "school"),
    ("Quenowick", "CAFÉ"),
    ("O'Tarvley", ""),
    ("Brelamoor", "1_1"),
)


def select_county(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str = DEFAULT_COUNTY,
    election: str | None = None,
) -> DataFrame:
    """Return one county's precinct table, total row first.

    Filters on a ballot's reporting county, which may differ from its election office's county.
    """
    table = find_precincts(
        load_precinct_report(spark, data_dir, election), [(county, "")]
    )
    return table.drop("CountyName", "SearchText").orderBy("RowNo")


def search_counties(
    spark: SparkSession,
    data_dir: str,
    *,
    texts: Sequence[str] = DEFAULT_COUNTY_SEARCHES,
    election: str | None = None,
) -> DataFrame:
    """Return the counties whose names contain each search text, total row first."""
    counties = sum_counties(load_county_level_report(spark, data_dir, election))
    return find_counties(counties, texts).orderBy("SearchText", "RowNo")


def search_precincts(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[tuple[str, str]] = DEFAULT_PRECINCT_SEARCHES,
    election: str | None = None,
) -> DataFrame:
    """Return the matching precincts for each county and search text, total row first."""
    matches = find_precincts(load_precinct_report(spark, data_dir, election), searches)
    return matches.orderBy("CountyName", "SearchText", "RowNo")


def find_counties(counties: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Build one table with a total row per `SearchText`.

    Matching is case-insensitive and does not support wildcards.
    """
    texts = list(dict.fromkeys(texts))
    matches = counties.withColumn(
        "SearchText", explode(array_literal(texts, "string"))
    ).filter(matches_search(col("CountyName"), col("SearchText")))
    searches_df = literal_frame(
        counties.sparkSession, schema_of(SearchText=TEXT), list(zip(texts))
    )
    return add_total_rows(matches, searches_df, "CountyName")


def find_precincts(
    precincts: DataFrame, searches: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build one table with a total row per `CountyName` and `SearchText`.

    An empty search text matches every precinct in the county.
    """
    schema = schema_of(CountyName=TEXT, SearchText=TEXT)
    searches_df = literal_frame(
        precincts.sparkSession, schema, list(dict.fromkeys(map(tuple, searches)))
    )
    matches = precincts.join(searches_df, "CountyName").filter(
        matches_search(col("PrecinctName"), col("SearchText"))
    )
    return add_total_rows(matches, searches_df, "PrecinctName")


def add_total_rows(
    df: DataFrame, required_tables: DataFrame, name_col: str
) -> DataFrame:
    """Number each table's rows by `name_col`, nulls first, and add their total as row 0.

    The columns of `required_tables` are the grouping keys that identify a table. Every table
    listed in it gets a total row, even if it is empty.
    """
    keys = required_tables.columns
    df = materialize(df)
    numbered = with_row_number(df, keys, [asc_nulls_first(name_col)], "RowNo")
    totals = roll_up(
        df.unionByName(required_tables, allowMissingColumns=True), keys, COUNT_COLUMNS
    )
    return (
        numbered.unionByName(
            totals.withColumn("RowNo", lit(0)), allowMissingColumns=True
        )
        .withColumn("IsTotal", col("RowNo") == 0)
        .select(*keys, "RowNo", "IsTotal", name_col, *COUNT_COLUMNS)
    )
