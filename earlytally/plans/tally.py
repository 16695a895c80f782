"""The tally: deduplicated ballots joined to the voter file, as weighted rows for reports to sum.

The published reports count a ballot once for every voter-file row and crosswalk row that it
matches. To avoid join fan-out, equivalent lookup rows can be pre-aggregated, with their row
count as `weight`. A heavily skewed voter id therefore contributes only a few rows to the join.
A negative weight retracts a previous count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from earlytally.functions.ballots import channel, is_outstanding, is_voted, receipt_day
from earlytally.functions.voters import party, party_or_unknown
from earlytally.operators.measures import roll_up
from earlytally.operators.parallel import run_concurrently
from earlytally.operators.skew import HeavyKeys
from earlytally.plans.ballots import deduplicate_election_ballots
from earlytally.rules import STANDARD_RULES, Rules

# `matched` is the portion of `weight` that comes from rows with a voter-file id.
WEIGHT_COLUMNS = ("weight", "matched")


def tally_election(
    ballots: DataFrame,
    voters: DataFrame,
    election: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build the tally for one election, by default the active one."""
    deduped_ballots, profiles = run_concurrently(
        ballots.sparkSession,
        lambda: deduplicate_election_ballots(ballots, election, rules),
        lambda: merge_heavy_ids(build_voter_profiles(voters, rules)),
    )
    return join_profiles(deduped_ballots, profiles, rules=rules)


def tally_ballots(
    deduped_ballots: DataFrame,
    voters: DataFrame,
    keep: Sequence[str] = (),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Enrich deduplicated ballots with location, party, channel, receipt day and status flags.

    `county_name` comes only from the voter file until `with_crosswalk` fills in missing values.
    `keep` lists additional columns to pass through.
    """
    return join_profiles(
        deduped_ballots,
        merge_heavy_ids(build_voter_profiles(voters, rules)),
        keep,
        rules,
    )


def build_voter_profiles(
    voters: DataFrame, rules: Rules = STANDARD_RULES, **extra_cols: Column
) -> DataFrame:
    """Select the id, location, party and `extra_cols` of each voter-file row, with a weight of 1."""
    voters_with_id = voters.filter(isnotnull("state_file_id"))
    return voters_with_id.withColumns({"party": party(rules), **extra_cols}).selectExpr(
        "state_file_id AS identification_number",
        "county_name",
        "precinct_name AS file_precinct",
        "party",
        *extra_cols,
        "1L AS weight",
        "bigint(voter_file_id IS NOT NULL) AS matched",
    )


def merge_heavy_ids(profiles: DataFrame) -> DataFrame:
    """Pre-aggregate identical profiles of heavy ids. For other ids this would only add a shuffle."""
    light, heavy = HeavyKeys.find(profiles, ["identification_number"]).split(profiles)
    return light if heavy is None else light.unionByName(compact_tally(heavy))


def join_profiles(
    deduped_ballots: DataFrame,
    profiles: DataFrame,
    keep: Sequence[str] = (),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Left-join deduplicated ballots to voter profiles. Unmatched ballots get a weight of 1."""
    return deduped_ballots.join(profiles, "identification_number", "left").select(
        *keep,
        "locality_name",
        "county_name",
        expr("coalesce(file_precinct, precinct_name) AS precinct_name"),
        party_or_unknown().alias("party"),
        channel(rules).alias("channel"),
        receipt_day().alias("receipt_day"),
        is_voted(rules).alias("voted"),
        is_outstanding(rules).alias("outstanding"),
        expr("coalesce(weight, 1) AS weight"),
        expr("coalesce(matched, 0) AS matched"),
    )


def with_crosswalk(tally: DataFrame, localities: DataFrame) -> DataFrame:
    """Fill in the county from the office's locality wherever the voter file has none.

    There is no broadcast hint, so Spark broadcasts the crosswalk only after checking its size.
    """
    crosswalk = localities.groupBy(
        "locality_name", col("county_name").alias("office_county")
    )
    return (
        tally.join(crosswalk.agg(expr("count(*) AS listings")), "locality_name", "left")
        .withColumns(
            {
                "county_name": coalesce("county_name", "office_county"),
                **{
                    name: expr(f"{name} * coalesce(listings, 1)")
                    for name in WEIGHT_COLUMNS
                },
            }
        )
        .drop("office_county", "listings")
    )


def compact_tally(tally: DataFrame) -> DataFrame:
    """Sum the weights of identical rows, so the tally scales with locations and days, not voters."""
    return roll_up(
        tally,
        [name for name in tally.columns if name not in WEIGHT_COLUMNS],
        WEIGHT_COLUMNS,
    )


def diff_tallies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta between two tallies: `after` unioned with `before` with negated weights."""
    return after.unionByName(
        before.withColumns({name: -col(name) for name in WEIGHT_COLUMNS})
    )
