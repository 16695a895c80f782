"""Tests for histogram-based top-k search against brute-force and SQL references."""

import math
import random

import pytest

from earlytally.llm.search import nearest_vectors, quantize, top_k
from tests.llm.compare import assert_matches_sql
from tests.llm.rows import with_clashing_columns


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(quantize(with_clashing_columns(df)))


def brute_force_top_k(rows, k):
    rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    for query_id, query in {row for row in rows if row[0] % 5 == 0}:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def run_top_k(spark, rows, k, **options):
    df = vectors(spark, rows)
    return sorted(top_k(df.filter("vec_id % 5 = 0"), df, k, **options).collect())


@pytest.mark.parametrize(
    ("k", "options"), [(5, {}), (40, {"bins": 16, "block_rows": 20})]
)
def test_edge_case_rows_match_brute_force(spark, k, options):
    rng = random.Random(k)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(-10, 80)]
    rows += [(i, [0.9] * 6) for i in range(160, 100, -1)]
    rows += [(200, []), (205, [0.0] * 6), (210, [1.0]), (211, [0.5] * 9)] + rows[:3]
    invalid_rows = [(300, None), (305, [None, 9.0]), (None, [9.0])]
    invalid_rows += [(310, [math.nan]), (315, [math.inf])]
    assert run_top_k(spark, rows + invalid_rows, k, **options) == sorted(
        brute_force_top_k(rows, k)
    )


def test_large_scores_do_not_lose_precision(spark):
    rows = [(0, [5e6, 1 / 256]), (1, [5e6, 0.0]), (2, [5e6, 1 / 256]), (3, [-5e6, 0.0])]
    assert run_top_k(spark, rows + [(4, [1e30])], 2) == sorted(
        brute_force_top_k(rows, 2)
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-1.0])]]
)
def test_fewer_candidates_than_k(spark, rows):
    assert run_top_k(spark, rows, 5) == sorted(brute_force_top_k(rows, 5))


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        nearest_vectors(spark, medium_dir), "nearest_vectors", medium_dir
    )
