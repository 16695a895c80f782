"""The precinct report with the audits' suggested corrections applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from earlytally.audits.geography import (
    map_precincts,
    deduplicate_localities,
    suggest_localities,
)
from earlytally.audits.matching import suggest_ids
from earlytally.operators.parallel import run_concurrently
from earlytally.plans.ballots import (
    VOTER_KEY,
    deduplicate_election_ballots,
    kept_records,
)
from earlytally.plans.tally import compact_tally, join_profiles, build_voter_profiles
from earlytally.plans.voters import get_master_records
from earlytally.reports.precincts import PRECINCT_KEY, count_precincts
from earlytally.scratch import stage
from earlytally.sources.folder import read_tables


def repaired_precinct_report(
    spark: SparkSession,
    data_dir: str,
    *,
    election: str | None = None,
    max_edits: int = 2
) -> DataFrame:
    """Compute the precinct report with the audits' suggested corrections applied.

    Restores id padding, deduplicates the lookup tables to prevent join fan-out, maps misspelt
    localities to a county, and assigns unmatched ballots to a voter-file precinct. Compare the
    result with the published report to measure the impact of cleaning the inputs.
    """
    tables = read_tables(spark, data_dir, "ballots", "voters", "localities")
    return build_repaired_report(*tables, election, max_edits).orderBy(*PRECINCT_KEY)


def build_repaired_report(
    ballots: DataFrame,
    voters: DataFrame,
    localities: DataFrame,
    election: str | None,
    max_edits: int,
) -> DataFrame:
    """Build the unsorted repaired report for one election, by default the active one."""
    deduped = deduplicate_election_ballots(ballots, election)
    master_records = get_master_records(voters)
    id_suggestions, locality_suggestions, precinct_mapping = run_concurrently(
        ballots.sparkSession,
        lambda: stage(
            suggest_ids(deduped, voters).select(*VOTER_KEY, "suggested_id").dropna()
        ),
        lambda: stage(suggest_localities(ballots, localities, max_edits)),
        lambda: stage(map_precincts(kept_records(ballots), master_records)),
    )
    # A voter can have records under both the original and corrected id, so deduplicate again.
    corrected_ballots = deduped.join(
        id_suggestions, list(VOTER_KEY), "left"
    ).withColumn("identification_number", coalesce("suggested_id", *VOTER_KEY))
    tally = join_profiles(
        kept_records(corrected_ballots, VOTER_KEY),
        build_voter_profiles(master_records),
        ["file_precinct"],
    )
    precinct_lookup = precinct_mapping.withColumnsRenamed(
        {"file_county": "usual_county", "file_precinct": "usual_name"}
    )
    # Remap county and precinct together, and only where the voter file does not conflict.
    should_remap = expr(
        "file_precinct IS NULL AND coalesce(county_name, usual_county) = usual_county"
    )
    replacement_cols = {"county_name": "usual_county", "precinct_name": "usual_name"}
    remapped_tally = (
        compact_tally(tally.drop("receipt_day"))
        .join(precinct_lookup, ["locality_name", "precinct_name"], "left")
        .withColumns(
            {
                c: when(should_remap, col(new)).otherwise(col(c))
                for c, new in replacement_cols.items()
            }
        )
    )
    crosswalk = deduplicate_localities(
        localities.unionByName(locality_suggestions.select(*localities.columns))
    )
    return count_precincts(remapped_tally, crosswalk)
