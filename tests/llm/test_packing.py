"""Tests for sequence packing: exact token ID round trips, layout invariants, tiers and steps."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earlytally.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from earlytally.llm.packing_plan import plan_slots
from earlytally.llm.tokens import CachingEncoder
from tests.llm.rows import make_documents, generate_text

EDGE_CASE_TEXTS = [
    "",
    " \n ",
    "It's 2 ^ 10, x^y and ^^ <|endoftext|>ΟΔΟΣ İ",
    "no break wide ́mark\x1cfile\x00nul 語語語 🙂🙂",
    "x" * 5000,
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def sequence_lengths(pieces) -> dict[int, int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset zero."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_caching_preserves_token_ids(name):
    encoder = CachingEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.by_word == (name == TOKENIZER_FILE)
    alphabet = "aAsSÉéßΣİ語'.,^ \n\u00a0\u0301\u05bc\ufb31 7"
    random_text = "".join(random.Random(0).choices(alphabet, k=50_000))
    for texts in (
        [""],
        EDGE_CASE_TEXTS + [generate_text(1, 900)],
        [generate_text(2, 900).title(), random_text] + EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40)))
def test_plan_assigns_each_token_once_and_pads_at_most_one_sequence(histogram):
    tokens = []
    positions_by_sequence = defaultdict(list)
    tiers = {}
    for slot in plan_slots(histogram, (4, 8, 16), 32):
        for token in range(slot.begin, slot.end):
            sequence_index, position = divmod(token + slot.shift, slot.room)
            tokens.append((slot.chunk_length, token))
            positions_by_sequence[slot.first_sequence + sequence_index].append(
                slot.offset + position
            )
            tiers[slot.first_sequence + sequence_index] = slot.tier
    assert sorted(tokens) == sorted(
        (n, t) for n, k in histogram.items() for t in range(n * k)
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_sequence.values()
    )
    assert all(
        len(positions) <= tiers[sequence_id]
        for sequence_id, positions in positions_by_sequence.items()
    )
    assert (
        sum(
            len(positions) < tiers[sequence_id]
            for sequence_id, positions in positions_by_sequence.items()
        )
        <= 1
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(plan_slots(histogram, (512, 1024, 2048), 16_384)) < 10 * 2048


def test_long_sequences_are_filled_from_shorter_tiers(spark):
    rows = [
        (i, "a " * (num_tokens - 1)) for i, num_tokens in enumerate([13, 3, 6, 2, 4])
    ]
    pieces = pack_documents(
        make_documents(spark, rows), tiers=(4, 8, 16), step_tokens=16
    ).collect()
    assert sorted(
        (p.doc_id, p.length, p.tier, p.offset, p.step_id) for p in pieces
    ) == [
        (0, 13, 16, 0, 0),
        (1, 3, 16, 13, 0),
        (2, 6, 8, 0, 1),
        (3, 2, 8, 6, 1),
        (4, 4, 4, 0, 2),
    ]


def test_edge_case_rows_round_trip(spark):
    rows = [(i, generate_text(i, i % 37)) for i in range(150)] + list(
        enumerate(EDGE_CASE_TEXTS, 200)
    )
    rows += [
        (300, None),
        (None, "no id"),
        (301, generate_text(1, 9000)),
        (302, "twice"),
        (302, "twice"),
    ]
    options = {"tiers": (16, 32, 64), "step_tokens": 256}
    packed_df = pack_documents(make_documents(spark, rows), **options)
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        ids = unpack_token_ids(sequences[piece.sequence_id].ids)
        restored[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert restored == {
        i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for i, text in rows
    }
    assert all(piece.doc_tokens == len(restored[piece.doc_id]) for piece in pieces)
    assert sum(n != sequences[s].tier for s, n in sequence_lengths(pieces).items()) <= 1

    steps = defaultdict(list)
    for row in sequences.values():
        steps[row.step_id].append((row.tier, sum(length**2 for length in row.lengths)))
    assert all(len({tier for tier, _ in step}) == 1 for step in steps.values())
    assert sum(sum(tier for tier, _ in step) != 256 for step in steps.values()) <= 3
    total_cost = sum(cost for step in steps.values() for _, cost in step)
    assert total_cost > 0.98 * sum(len(step) * max(step)[1] for step in steps.values())

    reordered_df = pack_documents(
        make_documents(spark, rows[::-1], partitions=1), **options
    )
    assert sorted(map(repr, reordered_df.collect())) == sorted(map(repr, pieces))


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0


def test_job_has_minimal_padding_and_valid_checksums(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    tokens_by_doc = {
        d.doc_id: tokenizer.encode(d.text, add_special_tokens=False).ids + [1]
        for d in docs
    }
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
    lengths = sequence_lengths(pieces).values()
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert sum(length not in (512, 1024, 2048) for length in lengths) <= 1
