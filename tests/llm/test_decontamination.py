"""Tests for alignment against a Smith-Waterman reference and leak detection on synthetic text."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from earlytally.llm.alignment import align
from earlytally.llm.arrays import Words
from earlytally.llm.decontamination import (
    LeakRules,
    _iter_seed_hits,
    _encode_words,
    _build_seed_index,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
)
from tests.llm.rows import make_documents, generate_text, with_clashing_columns

BENCHMARK_ITEMS = [(i, generate_text(1000 + i, 40)) for i in range(6)]
short_word_lists = st.lists(st.integers(0, 3), max_size=25)


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), dtype=int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def make_benchmark(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def make_contaminated_rows() -> list[tuple]:
    words = [text.split() for _, text in BENCHMARK_ITEMS]
    copies = {
        0: words[0],
        1: [f"“{word.upper()},”\n" for word in words[1]],
        2: ["changed" if pos % 5 == 4 else word for pos, word in enumerate(words[2])],
        3: [
            f"{w} added" if p % 7 == 0 else w
            for p, w in enumerate(words[3])
            if p % 9 != 8
        ],
        4: words[4][20:] + words[4][:20],
        5: words[5][:6],
    }
    rows = [
        (i, f"{generate_text(i, 50)} {' '.join(copy)} {generate_text(-i, 70)}")
        for i, copy in copies.items()
    ]
    rows += [(i, generate_text(i, 300)) for i in range(10, 40)] + [
        (50, None),
        (51, ""),
        (52, "?!"),
    ]
    return rows + [
        (None, BENCHMARK_ITEMS[0][1]),
        (60, f"{generate_text(60, 80_000)} {BENCHMARK_ITEMS[1][1]}"),
        (0, "clean"),
    ]


@given(short_word_lists, short_word_lists)
def test_alignment_score_matches_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_edited_copies_and_ignores_short_quotes(spark):
    benchmark_df = make_benchmark(
        spark,
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1] + [(7, None), (8, ""), (9, "ta ri")],
    )
    leaks = find_leaks(
        make_documents(spark, make_contaminated_rows()), benchmark_df
    ).collect()
    assert len(leaks) == 7
    leaks_by_pair = {(row.doc_id, row.item_id): row[2:] for row in leaks}
    assert set(leaks_by_pair) == {
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (None, 0),
        (60, 1),
    }
    assert leaks_by_pair[0, 0] == leaks_by_pair[1, 1] == (1.0, 50, 90)
    assert leaks_by_pair[60, 1] == (1.0, 80_000, 80_040)
    assert leaks_by_pair[2, 2] == ((2 * 32 - 7) / 80, 50, 89)

    small_block_leaks = find_leaks(
        make_documents(spark, make_contaminated_rows()), benchmark_df, block_bytes=700
    ).collect()
    assert sorted(map(repr, small_block_leaks)) == sorted(map(repr, leaks))


def test_detects_item_present_in_most_documents(spark):
    rows = [
        (i, f"{generate_text(i, 5)} {BENCHMARK_ITEMS[0][1]}") for i in range(200)
    ] + [(200, generate_text(200, 50))]
    assert (
        find_leaks(
            make_documents(spark, rows), make_benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 200
    )


def test_detects_quote_of_high_frequency_words(spark):
    common_text = "a b c d a c b d d b a c c a"
    rare_text = generate_text(7, 30)
    rng = random.Random(0)
    rows = [
        (1, f"{generate_text(1, 20)} {common_text} {generate_text(2, 20)}"),
        (2, " x ".join(rare_text.split()[::-1])),
    ]
    rows += [(3, " x y z ".join(rng.choices("abcd", k=500)))]
    leaks_df = find_leaks(
        make_documents(spark, rows),
        make_benchmark(spark, [(7, f"{common_text} {rare_text}")]),
    )
    assert leaks_df.collect() == [(1, 7, 14 / 44, 20, 34)]


def test_shared_phrase_yields_all_seed_hits_in_bounded_batches():
    items = Words.folded(pa.array([f"pick the right answer {i}" for i in range(500)]))
    word_frequencies = np.full(len(items.vocabulary), 1e-4)
    seed_index = _build_seed_index(
        list(range(500)), items, word_frequencies, LeakRules()
    )
    encoded_texts = _encode_words(
        pa.array(["pick the right answer. " * 1000] * 3), items.vocabulary
    )
    batch_hit_counts = [
        np.bincount(seed_index.items[seed_ids], minlength=500)
        for seed_ids, _ in _iter_seed_hits(seed_index, encoded_texts, 3)
    ]
    assert (
        set(np.sum(batch_hit_counts, axis=0))
        == set(np.max(batch_hit_counts, axis=0))
        == {6000}
    )
    assert np.sum(batch_hit_counts, axis=1).max() < 600_000


def test_repetitive_text_is_aligned_once(spark):
    docs = make_documents(spark, [(1, "start " + "ha " * 200_000)])
    assert find_leaks(docs, make_benchmark(spark, [(7, "ha " * 300)])).collect() == [
        (1, 7, 1.0, 1, 301)
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_documents(spark, make_contaminated_rows() * 2)
    clean_df = drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    expected_ids = [0, 5, *range(10, 40), 50, 51, 52]
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(expected_ids * 2)


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_job_matches_naive_substring_search(spark, medium_dir):
    def read_normalized_texts(table):
        rows = spark.read.parquet(f"{medium_dir}/{table}.parquet").collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower()))) for row in rows
        ]

    items = read_normalized_texts("benchmark")
    exact_matches = {
        (d, i)
        for d, text in read_normalized_texts("documents")
        for i, item in items
        if item in text
    }
    assert exact_matches
    assert {
        row[:2] for row in benchmark_leaks(spark, medium_dir).collect()
    } == exact_matches
