"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH_SCORE = 2
EDIT_PENALTY = 1


class Alignment(NamedTuple):
    """The best alignment score and its word span in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end and then shortest span."""
    score, item_end, end = _find_best_cell(item, passage)
    if not score:
        return Alignment(0, 0, 0)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, item end, passage end) of the best cell, keeping one matrix row in memory."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    gap_costs = np.arange(len(row)) * EDIT_PENALTY
    for item_end, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH_SCORE, -EDIT_PENALTY),
            row[1:] - EDIT_PENALTY,
        )
        # The gap penalty is linear, so a running maximum handles gaps within the row.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_end, end)
    return best
