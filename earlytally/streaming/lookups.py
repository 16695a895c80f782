"""Per-stream pinned copies of the voter file and the crosswalk.

A stream retracts a ballot's previous count by recomputing it. If a lookup table changed in the
meantime, it would subtract from the wrong group, so every run uses the first run's copy.
"""

from pyspark.sql import DataFrame, SparkSession

from earlytally.plans.tally import WEIGHT_COLUMNS, compact_tally, build_voter_profiles
from earlytally.sources.folder import read_table
from earlytally.storage.tables import KeyedTable, Table


def open_pinned_profiles(
    spark: SparkSession, data_dir: str, out_dir: str
) -> KeyedTable:
    """Open the voter profiles pinned in `out_dir` for lookup by id, creating them on first use."""
    profiles = build_voter_profiles(read_table(spark, data_dir, "voters"))
    keys = profiles.drop(*WEIGHT_COLUMNS).columns
    table = KeyedTable(spark, f"{out_dir}/voter_profiles", profiles.schema, keys)
    if not table.exists():
        table.replace(compact_tally(profiles))
    return table


def load_pinned_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Load the crosswalk pinned in `out_dir`, creating it on first use."""
    localities = read_table(spark, data_dir, "localities")
    table = Table(spark, f"{out_dir}/crosswalk", localities.schema)
    if not table.exists():
        table.replace(localities)
    return table.read()
