"""Compare the generic operators with brute-force reference implementations."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc

from earlytally.operators.components import connected_components
from earlytally.operators.joins import filter_by_keys
from earlytally.operators.ordered import OrderedGroups
from earlytally.operators.parallel import run_concurrently
from earlytally.operators.quantiles import exact_percentiles
from earlytally.operators.similar import fuzzy_match
from earlytally.operators.skew import HeavyKeys, left_join_skewed, with_group_aggregates
from earlytally.operators.small import collect_bounded
from tests.compare import assert_same_rows


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate (key, place, value) rows with two hot keys (one null) and mostly null values."""
    rng = random.Random(seed)
    keys = ["hot"] * 60 + [None] * 30 + [f"k{rng.randrange(40)}" for _ in range(40)]
    rng.shuffle(keys)
    return [(key, i, rng.choice([None] * 9 + [i])) for i, key in enumerate(keys)]


def create_test_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "key string, place long, value long")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_detects_hot_key_at_default_threshold(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id DIV 100) AS key")
    _, hot_df = HeavyKeys.find(df, ["key"]).split(df)
    assert hot_df.distinct().collect() == [(-1,)]


@pytest.mark.parametrize("seed", [1, 2])
def test_window_functions_span_block_boundaries(spark, heavy_keys, seed):
    rows = make_skewed_rows(seed)
    groups = OrderedGroups.of(create_test_df(spark, rows), ["key"], [desc("place")])
    assert groups.blocks.filter("key = 'hot'").select("_block").distinct().count() > 1
    result = (
        groups.with_running_sum("running", col("place"))
        .with_total("total", col("place"))
        .with_previous("previous", col("running"))
        .with_next("next", col("value"))
        .rows()
    )

    def build_expected_row(key, position, value) -> tuple:
        group = [row for row in reversed(rows) if row[0] == key]
        preceding = [row[1] for row in group if row[1] > position]
        following = [
            row[2] for row in group if row[1] < position and row[2] is not None
        ]
        total = sum(row[1] for row in group)
        previous = sum(preceding) if preceding else None
        return (
            key,
            position,
            value,
            sum(preceding) + position,
            total,
            previous,
            next(iter(following), None),
        )

    assert_same_rows(result.collect(), [build_expected_row(*row) for row in rows])


def test_skew_operators_match_naive_implementations(spark, heavy_keys):
    rows = make_skewed_rows(3)
    skewed_df = create_test_df(spark, rows)
    join_keys = ["hot", None, "k1", "k2", "k3", "absent"]
    keys_df = spark.createDataFrame(list(zip(join_keys)), "key string")

    expected_df = keys_df.join(skewed_df, "key", "left")
    assert_same_rows(
        left_join_skewed(keys_df, skewed_df, ["key"]).collect(), expected_df.collect()
    )
    filtered_df = filter_by_keys(skewed_df, keys_df, ["key"])
    assert_same_rows(
        filtered_df.collect(), [row for row in rows if row[0] in join_keys]
    )
    with_group_size = with_group_aggregates(skewed_df, ["key"], size=count("*"))
    assert_same_rows(
        with_group_size.collect(), [(*r, sum(o[0] == r[0] for o in rows)) for r in rows]
    )


def test_hot_keys_over_limit_fall_back_to_default_plan(spark, heavy_keys, monkeypatch):
    monkeypatch.setattr("earlytally.operators.skew.MAX_HEAVY_KEYS", 1)
    rows = make_skewed_rows(4)
    with_group_size = with_group_aggregates(
        create_test_df(spark, rows), ["key"], size=count("*")
    )
    assert_same_rows(
        with_group_size.collect(), [(*r, sum(o[0] == r[0] for o in rows)) for r in rows]
    )


@pytest.mark.parametrize(
    "chosen", ["false", "id = 0", "id % 40 = 1", "id % 20 = 0", "id % 20 = 1"]
)
def test_key_list_and_range_filters_keep_all_matches(spark, chosen):
    df = spark.range(20_000).selectExpr("string(nullif(id, 0)) AS key", "id")
    expected_df = df.filter(chosen)
    assert_same_rows(
        filter_by_keys(df, expected_df, ["key"]).collect(), expected_df.collect()
    )


def test_percentiles_are_exact(spark, heavy_keys):
    rows = [(key, position // 3, None) for key, position, _ in make_skewed_rows(5)]
    percentiles = {"low": 1, "half": 50, "high": 95, "top": 100}
    histogram = create_test_df(spark, rows).groupBy("key", "place").count()
    expected = []
    for key in {row[0] for row in rows}:
        values = sorted(row[1] for row in rows if row[0] == key)
        percentile_values = [
            values[(len(values) * p + 99) // 100 - 1] for p in percentiles.values()
        ]
        expected.append((key, len(values), *percentile_values))
    assert_same_rows(
        exact_percentiles(histogram, ["key"], "place", percentiles).collect(), expected
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    edges=st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=20, max_size=45
    )
)
def test_connected_components_match_naive_union_find(spark, edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(result.collect(), expected)


def test_connected_components_handle_long_chain_with_high_degree_node(
    spark, heavy_keys
):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((chain[-1], n) for n in range(300, 400)),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(result.collect(), [(node, 0) for node in range(400)])


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    words = sorted(
        {"".join(rng.choices("añ😀", k=rng.randrange(9))) for _ in range(150)}
    )
    words_df = spark.createDataFrame(list(zip(words)), "text string")
    pairs = [(a, b, edit_distance(a, b)) for a, b in product(words, words)]
    matches = fuzzy_match(words_df, words_df.toDF("entry"), max_edits)
    assert_same_rows(
        matches.collect(), [pair for pair in pairs if pair[2] <= max_edits]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
