"""Tests for level-wise deduplication of word windows against brute-force and SQL references."""

import random
from collections import Counter

import pytest

from earlytally.llm.substring_dedup import (
    level_lengths,
    remove_repeated_windows,
    substring_dedup,
)
from tests.llm.compare import assert_matches_sql
from tests.llm.rows import make_documents, generate_text
from tests.settings import settings


def brute_force_dedup(rows, window):
    rows = {(doc_id, text or "") for doc_id, text in rows}
    docs = [
        (i, float("inf") if i is None else i, text.encode().split()) for i, text in rows
    ]
    min_ranks = {}
    for _, rank, words in docs:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    result = []
    for doc_id, rank, words in docs:
        removed_positions, seen = set(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if min_ranks[ngram] < rank or ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), kept_text.decode()))
    return Counter(result)


def run_dedup(spark, rows, **options):
    result_df = remove_repeated_windows(make_documents(spark, rows), **options)
    return Counter(map(tuple, result_df.drop("removed").collect()))


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(20, 5) == [5, 10, 20]
    assert level_lengths(50, 8) == [7, 13, 25, 50]
    assert level_lengths(3, 5) == [3]


def test_keeps_first_occurrence(spark):
    rows = [(2, "x a b c d y"), (1, "a  b\tc\nd"), (3, "a b c z"), (4, "q q q q q q")]
    result_df = remove_repeated_windows(
        make_documents(spark, rows), window=4, first_length=1
    )
    assert {
        row.doc_id: (row.kept_text, row.removed) for row in result_df.collect()
    } == {
        1: ("a b c d", []),
        2: ("x y", [(1, 5)]),
        3: ("a b c z", []),
        4: ("q", [(1, 6)]),
    }


@pytest.mark.parametrize(("window", "first_length"), [(20, 5), (7, 2), (1, 5)])
def test_edge_case_rows_match_brute_force(spark, window, first_length):
    rng = random.Random(window)
    passage = generate_text(0, 45)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(200)))) for i in range(40)]
    rows += [
        (100 - i, f"{generate_text(i, i)} {passage} {generate_text(i + 50, 9)}")
        for i in range(1, 25)
    ]
    rows += [
        (-5, None),
        (-5, ""),
        (-4, " \t\r\n"),
        (None, passage),
        (None, f"{passage} é ü"),
    ]
    rows += [(200, generate_text(99, 30))] * 3 + [
        (200, generate_text(99, 31)),
        (201, generate_text(98, 30_000) * 2),
    ]
    options = {"window": window, "first_length": first_length, "shard_bytes": 30_000}
    assert run_dedup(spark, rows, **options) == brute_force_dedup(rows, window)


def test_levels_are_consistent_when_shards_are_recomputed(spark):
    """Simulate executor loss: each level reads from a separate shuffle, in a different row order."""
    rows = [(i, f"{generate_text(i, 7)} {generate_text(i % 5, 30)}") for i in range(60)]
    with settings(spark, {"spark.sql.exchange.reuse": "false"}):
        result_df = remove_repeated_windows(
            make_documents(spark, rows).repartition(7)
        ).drop("removed")
        assert Counter(map(tuple, result_df.collect())) == brute_force_dedup(rows, 20)


def test_salted_shard_grouping_matches_brute_force(spark):
    rng = random.Random(0)
    footer = generate_text(0, 21)
    rows = [
        (
            i,
            f"{generate_text(i, 7)} {generate_text(i % 25, 30)} {generate_text(i, 3)} {footer}",
        )
        for i in range(60)
    ]
    rows += [(-i, " ".join(rng.choices("aaab", k=150))) for i in range(10)]
    rows += [(None, generate_text(3, 30)), (70, None), (71, generate_text(71, 900))]
    assert run_dedup(
        spark, rows, shard_bytes=2000, group_blocks=6
    ) == brute_force_dedup(rows, 20)


def test_text_is_unchanged_when_all_candidates_are_pruned(spark):
    rows = [(i, generate_text(i, 60)) for i in range(8)]
    assert run_dedup(spark, rows) == Counter((i, 60, 0, text) for i, text in rows)


def test_empty_input(spark):
    assert not run_dedup(spark, [])


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(substring_dedup(spark, small_dir), "substring_dedup", small_dir)
