"""Build a multi-length packing plan from the histogram of chunk lengths.

Chunks of equal length are interchangeable, so the plan consists of *patterns*: a combination of
lengths and the number of sequences that use it. Each pattern nearly exhausts one length, so the plan
size depends on the longest tier rather than on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np


class Slot(NamedTuple):
    """Mapping from a token range of equal-length chunks to positions in the output sequences.

    With all chunks of `chunk_length` concatenated, the tokens from `begin` to `end` fill `room`
    tokens at `offset` in consecutive sequences. Token `t` has index ``t + shift`` among all tokens
    assigned to that region, starting from `first_sequence`. Sequence `s` has index
    ``s + step_shift`` when sequences are grouped into training steps.
    """

    chunk_length: int
    begin: int
    end: int
    shift: int
    room: int
    offset: int
    first_sequence: int
    tier: int
    step_shift: int


@dataclass
class _PackingPattern:
    """Layout shared by `repeats` sequences: whole `chunks`, then a `gap` filled by split chunks."""

    tier: int
    chunks: Counter
    gap: int
    repeats: int
    first_sequence: int = 0
    step_shift: int = 0

    def attention_cost(self) -> int:
        return self.gap**2 + sum(
            count * length**2 for length, count in self.chunks.items()
        )

    def slot(self, *range_fields: int) -> Slot:
        return Slot(*range_fields, self.first_sequence, self.tier, self.step_shift)


def plan_slots(
    histogram: Mapping[int, int], tiers: Sequence[int], step_tokens: int
) -> list[Slot]:
    """Assign every token to a slot, given the number of chunks of each length."""
    patterns = list(_pack_tiers(histogram, tiers))
    _assign_sequence_ids(patterns, step_tokens)

    slots, assigned = [], Counter()
    for pattern in patterns:
        offset = 0
        for length, count in pattern.chunks.items():
            begin, capacity = assigned[length], length * count
            assigned[length] += capacity * pattern.repeats
            slots.append(
                pattern.slot(length, begin, assigned[length], -begin, capacity, offset)
            )
            offset += capacity

    leftover_lengths = [
        length
        for length in sorted(histogram)
        if assigned[length] < length * histogram[length]
    ]
    for pattern in sorted(patterns, key=lambda pattern: -pattern.gap):
        offset = sum(length * count for length, count in pattern.chunks.items())
        filled = 0
        while tokens_needed := pattern.gap * pattern.repeats - filled:
            length = leftover_lengths[-1]
            begin = assigned[length]
            end = assigned[length] = min(
                begin + tokens_needed, length * histogram[length]
            )
            slots.append(
                pattern.slot(length, begin, end, filled - begin, pattern.gap, offset)
            )
            filled += end - begin
            if end == length * histogram[length]:
                leftover_lengths.pop()
    return slots


def _pack_tiers(
    histogram: Mapping[int, int], tiers: Sequence[int]
) -> Iterator[_PackingPattern]:
    """Pack the tiers longest first, never allocating more capacity than there are tokens.

    The leftover chunks then fill the gaps exactly, including one final short sequence.
    """
    remaining = np.zeros(max(tiers) + 1, dtype=np.int64)
    remaining[list(histogram)] = list(histogram.values())
    remaining_tokens = sum(length * count for length, count in histogram.items())
    for tier, next_tier in pairwise([*sorted(tiers, reverse=True), 0]):
        while remaining_tokens >= tier and remaining[next_tier + 1 :].any():
            chunks = _fill_window(remaining, tier)
            repeats = min(
                remaining_tokens // tier,
                *(int(remaining[n]) // count for n, count in chunks.items()),
            )
            for length, count in chunks.items():
                remaining[length] -= count * repeats
            remaining_tokens -= tier * repeats
            yield _PackingPattern(tier, chunks, tier - sum(chunks.elements()), repeats)
        if remaining[next_tier + 1 :].any():
            break
    if remaining_tokens:
        yield _PackingPattern(
            min(tier for tier in tiers if tier >= remaining_tokens),
            Counter(),
            remaining_tokens,
            1,
        )


def _fill_window(remaining: np.ndarray, capacity: int) -> Counter:
    """Greedily fill a window, longest chunk first, then preferring chunks that allow an exact fit."""
    remaining, chunks = remaining.copy(), Counter()
    candidates = np.flatnonzero(remaining)
    while len(candidates):
        length = int(candidates[-1])
        chunks[length] += 1
        remaining[length] -= 1
        capacity -= length
        fitting = np.flatnonzero(remaining[: capacity + 1])
        residual = capacity - fitting
        exact_fits = fitting[
            (residual == 0) | (remaining[residual] > (residual == fitting))
        ]
        candidates = exact_fits if len(exact_fits) else fitting
    return chunks


def _assign_sequence_ids(patterns: list[_PackingPattern], step_tokens: int) -> None:
    """Assign ids by tier and attention cost, so that consecutive sequences form a balanced step."""
    patterns.sort(key=lambda pattern: (-pattern.tier, -pattern.attention_cost()))
    sequence_id = step_id = 0
    for tier, tier_patterns in groupby(patterns, key=lambda pattern: pattern.tier):
        sequences_per_step = step_tokens // tier
        step_shift = step_id * sequences_per_step - sequence_id
        for pattern in tier_patterns:
            pattern.first_sequence, pattern.step_shift = sequence_id, step_shift
            sequence_id += pattern.repeats
        step_id = -(-(sequence_id + step_shift) // sequences_per_step)
