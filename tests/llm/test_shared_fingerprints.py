"""Tests for salted fingerprint grouping: size bounds, and flags against a set-based reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earlytally.llm.shared_fingerprints import (
    Inquiry,
    flag_shared_entries,
    make_passthrough_block,
)


@given(st.integers(1, 10**8), st.integers(2, 10**4))
def test_groups_cover_all_shards_within_size_limit(num_shards, group_blocks):
    plan = Inquiry.among(num_shards, group_blocks, by_id=False)
    assert plan.team_size <= group_blocks
    assert (plan.team_size - 1) ** plan.steps < num_shards <= plan.team_size**plan.steps


def test_100_tb_corpus_requires_two_steps():
    assert Inquiry.among(25_000_000, 8192, by_id=True) == Inquiry(5000, 2, by_id=True)


@pytest.mark.parametrize("by_id", [False, True])
def test_three_step_flags_match_set_based_reference(spark, by_id):
    rng = np.random.default_rng(0)
    plan = Inquiry.among(20, 3, by_id)
    assert plan.steps == 3
    # Every shard contains (5, 0). Equal entries with different routing keys are distinct fingerprints.
    fingerprint_sets = [
        {(5, 0), *map(tuple, rng.integers(0, (27, 8), (12, 2)))} for _ in range(20)
    ]
    shards = [
        {fingerprint: rng.integers(6) for fingerprint in sorted(fingerprints)}
        for fingerprints in fingerprint_sets
    ]
    blocks = []
    entry_dtype = np.uint64 if by_id else np.uint32
    for shard_id, shard in enumerate(shards):
        (routing_keys, entries), ids = np.array(list(shard), np.uint32).T, np.array(
            list(shard.values())
        )
        blocks.append(
            plan.blocks(shard_id, routing_keys, entries.astype(entry_dtype), ids)
        )
        blocks.append(make_passthrough_block(shard_id, b"note %d" % shard_id))

    blocks_df = spark.createDataFrame(pa.concat_tables(blocks))
    results = sorted(flag_shared_entries(blocks_df, plan).collect())
    for shard_id, shard in enumerate(shards):
        other_shards = shards[:shard_id] + shards[shard_id + 1 :]
        passthrough, *flags = (row.entries for row in results if row.sender == shard_id)
        assert passthrough == b"note %d" % shard_id
        assert list(b"".join(flags)) == [
            any(
                fingerprint in other and (other[fingerprint] < doc_id or not by_id)
                for other in other_shards
            )
            for fingerprint, doc_id in shard.items()
        ]
