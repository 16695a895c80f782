"""A cube of returned ballots by county, party, channel and week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, grouping, grouping_id, lit, when

from earlytally.defaults import START_DATE
from earlytally.functions.dates import clamp_to_start, week_start
from earlytally.operators.measures import roll_up
from earlytally.operators.small import literal_frame
from earlytally.plans.ballots import ignoring_precinct
from earlytally.plans.tally import tally_election, with_crosswalk
from earlytally.schemas import TEXT, schema_of
from earlytally.sources.folder import read_tables

# Maps each dimension to its one-letter code in the `grain` column.
DIMENSIONS = {"county_name": "c", "party": "p", "channel": "h", "week_start": "w"}


def returns_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    election: str | None = None,
    start_date: date = START_DATE,
) -> DataFrame:
    """Count returned ballots by county, party, channel and week, with all subtotals.

    Any drill-down is then a lookup. `grain` lists the dimensions that a row is grouped by, which
    distinguishes a subtotal from ballots whose county is actually null.
    """
    ballots, voters, localities = read_tables(
        spark, data_dir, "ballots", "voters", "localities"
    )
    tally = tally_election(ignoring_precinct(ballots), voters, election)
    return cube_returns(with_crosswalk(tally, localities), start_date)


def cube_returns(tally: DataFrame, start_date: date) -> DataFrame:
    """Build the cube of a tally's votes, pre-aggregating before expanding to 16 grouping sets."""
    base_counts = (
        tally.filter("voted")
        .withColumn(
            "week_start",
            week_start(clamp_to_start(col("receipt_day"), lit(start_date))),
        )
        .groupBy(*DIMENSIONS)
        .agg(F.sum("weight").alias("voted"))
    )
    grain_codes = [when(grouping(name) == 0, code) for name, code in DIMENSIONS.items()]
    grain = when(grouping_id() == 2 ** len(DIMENSIONS) - 1, "total").otherwise(
        concat_ws("", *grain_codes)
    )
    cube = base_counts.cube(*DIMENSIONS).agg(
        grain.alias("grain"), F.sum("voted").alias("voted")
    )
    # A cube over empty input has no rows, but the grand total must always be present.
    total_row = literal_frame(tally.sparkSession, schema_of(grain=TEXT), [("total",)])
    return roll_up(
        cube.unionByName(total_row, allowMissingColumns=True),
        ["grain", *DIMENSIONS],
        ["voted"],
    )
