"""Tests for deep-shallow suffix sorting and byte-level deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earlytally.llm.corpus import read_corpus_table
from earlytally.llm.deep_shallow import common_prefix_length, sort_suffixes
from earlytally.llm.suffix_dedup import remove_repeated_bytes, suffix_array_dedup
from tests.llm.rows import make_documents, generate_text

PERIODS = (56, 57, 58, 61, 200, 9000)
short_byte_strings = st.lists(st.sampled_from([0, 97, 255]), max_size=60).map(bytes)


def brute_force_dedup(rows, length):
    docs = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    substring_counts = Counter(
        t[i : i + length] for _, t in docs for i in range(len(t) - length + 1)
    )
    for doc_id, text in docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, x in zip(text, removal_mask, strict=True) if not x
        )


def run_dedup(spark, rows, **options):
    result = remove_repeated_bytes(make_documents(spark, rows), **options).collect()
    return Counter(
        (i, n, tuple(map(tuple, spans)), bytes(kept_bytes))
        for i, n, spans, kept_bytes in result
    )


@given(short_byte_strings, st.integers(1, 4), st.sampled_from([0, 8, 16]))
def test_sorts_suffixes_lexicographically(text, repeats, shallow_depth):
    text *= repeats
    suffixes = [text[start : start + 70] for start in range(len(text))]
    order = sort_suffixes(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[index] for index in order] == sorted(suffixes)


@given(short_byte_strings, short_byte_strings)
def test_common_prefix_length(left, right):
    prefix_length = common_prefix_length(left, right)
    assert left[:prefix_length] == right[:prefix_length]
    assert (
        prefix_length == min(len(left), len(right))
        or left[prefix_length] != right[prefix_length]
    )


def test_removes_all_occurrences_and_keeps_repeats_below_min_length(spark):
    rows = [(1, "<abcdef>"), (2, "[abcdef]"), (3, "(abcde)"), (4, "abc"), (5, "def")]
    assert {row[0]: row[3] for row in run_dedup(spark, rows, length=6)} == {
        1: b"<>",
        2: b"[]",
        3: b"(abcde)",
        4: b"abc",
        5: b"def",
    }


@pytest.mark.parametrize(
    ("length", "bucket_rows"), [(400, 2048), (400, 3), (13, 8), (1, 50)]
)
def test_edge_case_rows_match_brute_force(spark, length, bucket_rows):
    rng = random.Random(length)
    passage = generate_text(0, 200, "é ß 語 ta ri mo")
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(150)))) for i in range(30)]
    rows += [
        (
            30 + i,
            generate_text(i, 9) + passage[3 * i : 290 + 4 * i] + generate_text(-i, 5),
        )
        for i in range(30)
    ]
    rows += [
        (n, f"{n}{generate_text(n // 2, 99)[: 399 + n // 2 - 50]}{n % 2}")
        for n in range(100, 106)
    ]
    rows += [(70, None), (71, ""), (None, passage), (72, "=" * 400), (73, "-" * 401)]
    rows += [(80, generate_text(80, 90))] * 2 + [
        (80, "same id"),
        (81, generate_text(81, 12_000) + generate_text(81, 70)),
    ]
    rows += [
        (90 + i, generate_text(i, 20) + "ab cde " * n + generate_text(-i, 80))
        for i, n in enumerate(PERIODS)
    ]
    result = run_dedup(spark, rows, length=length, bucket_rows=bucket_rows)
    assert result == Counter(brute_force_dedup(rows, length))


def test_empty_input(spark):
    assert not run_dedup(spark, [])


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(suffix_array_dedup(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 400)
    )
