"""Deduplication of the ballot list to one record per voter and election."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from earlytally.functions.ballots import is_live, resolution_order, has_election_name
from earlytally.operators.ranking import first_per_key
from earlytally.operators.skew import HeavyKeys
from earlytally.plans.elections import resolve_election, filter_by_election
from earlytally.rules import STANDARD_RULES, Rules

VOTER_KEY = ("identification_number",)
# The id comes first because Spark sorts fastest when the leading key has distinct prefixes.
VOTER_ELECTION_KEY = (*VOTER_KEY, "election_name")


def filter_live_records(ballots: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the records that have an election name and are not void."""
    return ballots.filter(has_election_name() & is_live(rules))


def ignoring_precinct(rows: DataFrame) -> DataFrame:
    """Set the precinct to null, so jobs that do not output it avoid reading and shuffling it.

    Spark cannot prune the column because it is a deduplication tie-breaker. Tied records have
    the same channel, receipt date, ongoing flag and locality, so those values are unaffected.
    """
    return rows.withColumn("precinct_name", lit(None).cast("string"))


def without_location(ballots: DataFrame) -> DataFrame:
    """Like `ignoring_precinct`, but also set the locality to null for jobs that need neither."""
    return ignoring_precinct(ballots).withColumn(
        "locality_name", lit(None).cast("string")
    )


def kept_records(
    ballots: DataFrame,
    keys: Sequence[str] = VOTER_ELECTION_KEY,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Keep the first live record per key in resolution order. Null ids count as one voter.

    Filter on receipt date or channel only after deduplicating: an undated record can outrank a
    dated one, so filtering first would change which record is kept.
    """
    return first_per_key(
        filter_live_records(ballots, rules), keys, resolution_order(rules)
    )


def repartition_by_voter(ballots: DataFrame) -> DataFrame:
    """Repartition live records by id, so deduplication and a join on id share one shuffle.

    On its own, `kept_records` partitions by id and election, which such a join cannot
    reuse. Records with heavy ids are deduplicated first to avoid skewed partitions.
    """
    light, heavy = HeavyKeys.find(ballots, VOTER_KEY).split(
        filter_live_records(ballots)
    )
    records = light if heavy is None else light.unionByName(kept_records(heavy))
    return records.repartition(*VOTER_KEY)


def deduplicate_election_ballots(
    ballots: DataFrame, election: str | None = None, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the deduplicated ballots of one election, by default the active one.

    The result is partitioned by id alone, so a join to the voter file does not shuffle it again.
    """
    return kept_records(
        filter_by_election(ballots, resolve_election(ballots, election)),
        VOTER_KEY,
        rules,
    )
