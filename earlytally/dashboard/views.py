"""Chart data and summary lists derived from the precinct report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit, when

from earlytally.operators.measures import roll_up
from earlytally.operators.ranking import top_per_key
from earlytally.reports.precincts import (
    COUNT_COLUMNS,
    PRECINCT_KEY,
    load_precinct_report,
    load_county_level_report,
    sum_counties,
)
from earlytally.rules import PARTIES
from earlytally.scratch import materialize


def returned_vs_out(
    spark: SparkSession, data_dir: str, *, election: str | None = None
) -> DataFrame:
    """Compare returned and outstanding ballots per party, statewide and for every county."""
    return build_party_chart(load_county_level_report(spark, data_dir, election))


def build_party_chart(precincts: DataFrame) -> DataFrame:
    """Unpivot the counts to one row per area and party.

    Ballots without a county count only toward the state total.
    """
    by_county = materialize(roll_up(precincts, ["CountyName"], COUNT_COLUMNS))
    counties = by_county.filter(isnotnull("CountyName")).withColumn(
        "AreaLevel", lit("county")
    )
    state = roll_up(by_county, [], COUNT_COLUMNS).withColumn("AreaLevel", lit("state"))
    stack_args = ", ".join(
        f"'{party}', {party}VotedCount, {party}OutCount" for party in PARTIES
    )
    return counties.unionByName(state, allowMissingColumns=True).selectExpr(
        "AreaLevel",
        "CountyName",
        f"stack({len(PARTIES)}, {stack_args}) AS (Party, Returned, StillOut)",
    )


def top_outstanding_precincts(
    spark: SparkSession, data_dir: str, *, count: int = 5, election: str | None = None
) -> DataFrame:
    """List each county's precincts with the most outstanding ballots, to target reminders."""
    return rank_outstanding(load_precinct_report(spark, data_dir, election), count)


def rank_outstanding(precincts: DataFrame, count: int) -> DataFrame:
    """Return each county's top named precincts, with their share of its outstanding ballots."""
    outstanding = materialize(precincts.filter("OutCount > 0"))
    order_by = [desc("OutCount"), "PrecinctName"]
    top = top_per_key(
        outstanding.dropna(subset=PRECINCT_KEY),
        ["CountyName"],
        order_by,
        count,
        "RowNo",
    )
    totals = sum_counties(outstanding).selectExpr(
        "CountyName", "OutCount AS county_out"
    )
    return top.join(totals, "CountyName").selectExpr(
        "CountyName",
        "RowNo",
        "PrecinctName",
        "OutCount",
        "OutCount / county_out AS CountyShare",
    )


def pool_small_precincts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ballots: int = 10,
    election: str | None = None,
) -> DataFrame:
    """Pool very small precincts before release, so that no published row identifies voters."""
    return pool_precincts(load_precinct_report(spark, data_dir, election), min_ballots)


def pool_precincts(precincts: DataFrame, min_ballots: int) -> DataFrame:
    """Roll up precincts below `min_ballots` by county, and pools still below it by state."""
    is_small = col("VotedCount") + col("OutCount") < min_ballots
    areas = precincts.withColumn("AreaLevel", lit("precinct"))
    for level, name_col in (
        ("county_pool", "PrecinctName"),
        ("state_pool", "CountyName"),
    ):
        pooled_cols = {
            "AreaLevel": when(is_small, level).otherwise(col("AreaLevel")),
            name_col: when(~is_small, col(name_col)),
        }
        areas = roll_up(
            areas.withColumns(pooled_cols), ["AreaLevel", *PRECINCT_KEY], COUNT_COLUMNS
        )
    return areas
