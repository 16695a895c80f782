"""Iterative proportional fitting of the early voters to the registered electorate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.operators.measures import weighted_counts
from earlytally.plans.voters import build_electorate
from earlytally.rules import PARTIES
from earlytally.scratch import materialize
from earlytally.sources.folder import read_tables


def rake_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 20,
    election: str | None = None,
) -> DataFrame:
    """Weight the early voters to match the registered voters of each precinct and party.

    A high weight indicates a group that is under-represented in the returns so far.
    """
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    return compute_raking_weights(
        build_electorate(ballots, voters, election), iterations
    )


def compute_raking_weights(electorate: DataFrame, iterations: int) -> DataFrame:
    """Compute the `weight` of each precinct and party with votes, fitting each margin in turn.

    Every weight is a party factor times a precinct factor, and the precinct factor depends only on
    that precinct's row and the three party factors. Each iteration is therefore one aggregation
    over the materialized precinct rows, and only the three party factors carry over to the next.
    """
    if iterations < 1:
        raise ValueError("raking needs at least one iteration")
    count_conditions = {
        f"registered_{party}": f"party = '{party}'" for party in PARTIES
    } | {f"voted_{party}": f"party = '{party}' AND voted" for party in PARTIES}
    precincts = materialize(
        electorate.groupBy("county_name", "precinct_name")
        .agg(*weighted_counts(count_conditions, weight="1"))
        .filter(" OR ".join(f"voted_{party} > 0" for party in PARTIES))
    )
    totals = _collect_sums(precincts, {name: name for name in count_conditions})
    parties = [party for party in PARTIES if totals[f"voted_{party}"]]

    factors = {
        party: totals[f"registered_{party}"] / totals[f"voted_{party}"]
        for party in parties
    }
    for _ in range(iterations - 1 if parties else 0):
        precinct_factor = _precinct_factor_sql(parties, factors)
        weighted_votes = _collect_sums(
            precincts, {p: f"voted_{p} * {precinct_factor}" for p in parties}
        )
        factors = {
            party: totals[f"registered_{party}"] / weighted_votes[party]
            for party in parties
        }

    stack_args = ", ".join(
        f"'{p}', voted_{p}, {factors.get(p, 0.0)!r}D" for p in PARTIES
    )
    return (
        precincts.selectExpr(
            "*", f"stack({len(PARTIES)}, {stack_args}) AS (party, voted, factor)"
        )
        .filter("voted > 0")
        .withColumn(
            "weight", F.expr(f"factor * {_precinct_factor_sql(parties, factors)}")
        )
        .select("county_name", "precinct_name", "party", "voted", "weight")
    )


def _precinct_factor_sql(parties: Sequence[str], factors: Mapping[str, float]) -> str:
    """Build SQL for the factor that scales a precinct to its target, given the party factors."""
    target = " + ".join(f"registered_{party}" for party in parties)
    weighted_votes = " + ".join(
        f"voted_{party} * {factors[party]!r}D" for party in parties
    )
    return f"(({target}) / ({weighted_votes}))" if parties else "1"


def _collect_sums(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, float | None]:
    sum_exprs = [f"sum({expr}) AS {name}" for name, expr in exprs.items()]
    return df.selectExpr(*sum_exprs).first().asDict()
