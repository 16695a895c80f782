"""Column expressions for support scores and party in the voter file."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nanvl, when

from earlytally.rules import STANDARD_RULES, Rules


def support_score() -> Column:
    """Return the support score with NaN as null, since Spark ranks NaN above every number."""
    return nanvl("dem_support", lit(None))


def valid_score() -> Column:
    """Return the support score if it is between 0 and 100, else null."""
    score = col("dem_support")
    return when(score.between(0, 100), score)


def party(rules: Rules = STANDARD_RULES) -> Column:
    """Classify a voter as 'Dem', 'Rep' or 'Unknown' by party code.

    Undetermined codes fall back to the support score.
    """
    code = col("likely_party")
    score = support_score()
    party_from_score = when(score >= rules.score_cutoff, "Dem").otherwise("Rep")
    return (
        when(code.isin(*rules.dem_codes), "Dem")
        .when(code.isin(*rules.rep_codes), "Rep")
        .when(code.isin(*rules.scored_codes) & isnotnull(score), party_from_score)
        .otherwise("Unknown")
    )


def party_or_unknown(party_col: str = "party") -> Column:
    """Default the party to 'Unknown' for ballots that match no voter in an outer join."""
    return coalesce(party_col, lit("Unknown"))
