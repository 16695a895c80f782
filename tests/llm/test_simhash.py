"""Tests for SimHash fingerprints, bit-sliced comparison and grouping against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from earlytally.llm.hamming import find_hamming_edges, find_near_pairs
from earlytally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash_groups,
)
from tests.llm.rows import make_documents, generate_text


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]


def make_clustered_fingerprints(seed: int, size: int) -> list[int]:
    """Generate distinct fingerprints within a small Hamming distance of one of three centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randrange(7)) for _ in range(size))
    return list(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_slicing_finds_near_pairs_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(radius, 200) * 2
    bucket_ends = [
        next(end for end in (1, 64, 70, len(fingerprints)) if i < end)
        for i in range(len(fingerprints))
    ]
    pair_indices = find_near_pairs(
        np.array(fingerprints, np.uint64), np.array(bucket_ends), radius
    )
    assert sorted(zip(*pair_indices, strict=True)) == [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(i + 1, bucket_ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(1, 500)
    signed_rows = [
        (value,) for value in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ]
    edges_df = find_hamming_edges(
        spark.createDataFrame(signed_rows, "fingerprint long"), 3, bucket_rows=30
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )


def expected_groups(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    return Counter(
        (
            i,
            fingerprint,
            min(
                (
                    j
                    for j, v in doc_fingerprints
                    if v in components[fingerprint] and j is not None
                ),
                default=None,
            ),
        )
        for i, fingerprint in doc_fingerprints
    )


def make_edge_case_rows() -> list[tuple]:
    long_text = generate_text(1, 3000)
    rows = [(i, f"{long_text} ending {i}") for i in range(10, 20)] + [
        (i, "Same") for i in (7, 8)
    ]
    rows += [(1, None), (2, ""), (3, " \x0b"), (4, "sAME"), (5, "É a"), (6, "é a")]
    return (
        rows
        + [(None, "same"), (None, "alone"), (30, generate_text(2, 70_000))]
        + [(9, "a b c d")] * 2
    )


def test_edge_case_rows_match_brute_force(spark):
    groups = find_near_duplicate_groups(
        make_documents(spark, make_edge_case_rows())
    ).collect()
    assert Counter(
        (i, fingerprint % 2**64, group_id) for i, fingerprint, group_id in groups
    ) == expected_groups(make_edge_case_rows())


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = make_documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 9, 10, 30, None]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, f"{fingerprint:016x}", group_id)
        for i, fingerprint, group_id in expected_groups(rows)
    ]
    assert sorted(simhash_groups(spark, small_dir).collect()) == sorted(expected)
