"""One JSON file per dashboard table, so that a page loads one county instead of all precincts.

Each run writes a new release into ``site`` and then replaces ``site/index.json``, which lists
the file of every table, so a page always reads a consistent release. Previous releases are then
archived in ``earlier``, so that stale tables of removed counties are no longer served.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnotnull, lit, substring_index, when

from earlytally.dashboard.tables import add_total_rows
from earlytally.functions.text import safe_folder_name
from earlytally.operators.small import literal_frame
from earlytally.reports.precincts import (
    COUNTS_SCHEMA,
    load_precinct_report,
    sum_counties,
)
from earlytally.schemas import BOOLEAN, LONG, TEXT, extend, schema_of
from earlytally.scratch import materialize, resolve_output_dir
from earlytally.storage.documents import write_array, write_arrays
from earlytally.storage.files import HadoopFileSystem
from earlytally.storage.public import mark_public

_RELEASE_PREFIX = "tables-release-"
_TABLE_KEY_SCHEMA = schema_of(TableKind=TEXT, TableCounty=TEXT)
_ROW_SCHEMA = extend(
    _TABLE_KEY_SCHEMA,
    schema_of(RowNo=LONG, IsTotal=BOOLEAN, RowName=TEXT),
    COUNTS_SCHEMA,
)


def publish_pinned_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    election: str | None = None,
) -> DataFrame:
    """Publish the county table and each county's precinct table, total row first.

    The folder to serve is ``<out_dir>/site``. Returns the rows of the published files.
    """
    tables = build_all_tables(
        materialize(load_precinct_report(spark, data_dir, election))
    )
    return publish_tables(tables, resolve_output_dir(spark, out_dir, "pages"))


def build_all_tables(precincts: DataFrame) -> DataFrame:
    """Build the county table and one precinct table per county, each with a total row."""
    counties = sum_counties(precincts).withColumnRenamed("CountyName", "RowName")
    precinct_rows = precincts.filter(isnotnull("CountyName")).withColumnsRenamed(
        {"CountyName": "TableCounty", "PrecinctName": "RowName"}
    )
    rows = precinct_rows.withColumn("TableKind", lit("precincts")).unionByName(
        counties.withColumn("TableKind", lit("counties")), allowMissingColumns=True
    )
    required_tables = literal_frame(
        precincts.sparkSession, _TABLE_KEY_SCHEMA, [("counties", None)]
    )
    return add_total_rows(rows, required_tables, "RowName")


def publish_tables(tables: DataFrame, out_dir: str) -> DataFrame:
    """Write a new release, point the index at it and return the published rows."""
    spark = tables.sparkSession
    site_dir = f"{out_dir}/site"
    release = f"{_RELEASE_PREFIX}{uuid.uuid4().hex}"
    county_slug = when(isnotnull("TableCounty"), safe_folder_name("TableCounty"))
    mark_public(spark, site_dir)
    write_arrays(
        tables,
        f"{site_dir}/{release}",
        concat_ws("-", "TableKind", county_slug),
        "RowNo",
    )

    published = spark.read.schema(_ROW_SCHEMA).json(
        f"{site_dir}/{release}", multiLine=True, mode="FAILFAST"
    )
    index = published.filter("IsTotal").select(
        *_TABLE_KEY_SCHEMA.names,
        substring_index("_metadata.file_path", "/", -2).alias("File"),
    )
    fs = HadoopFileSystem(spark)
    with fs.staging_folder(site_dir) as staging_dir:
        write_array(
            materialize(index).orderBy(*_TABLE_KEY_SCHEMA.names),
            f"{staging_dir}/index.json",
        )
        fs.move_over(f"{staging_dir}/index.json", f"{site_dir}/index.json")
    for name in fs.names(site_dir):
        if name.startswith(_RELEASE_PREFIX) and name != release:
            fs.make_folder(f"{out_dir}/earlier")
            fs.move(f"{site_dir}/{name}", f"{out_dir}/earlier/{name}")
    return published
