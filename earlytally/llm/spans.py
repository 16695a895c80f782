"""Utilities for merging and removing half-open spans within a document."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

SPANS_DDL = "array<struct<start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    merged_starts = [int(starts[0]), *starts[gaps + 1].tolist()]
    return list(zip(merged_starts, [*ends[gaps].tolist(), int(ends[-1])], strict=True))


def between(items: Sequence, spans: Sequence[tuple[int, int]]) -> list[Sequence]:
    """Return the slices of `items` before, between and after the sorted, disjoint `spans`."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(items)]
    return [items[start:end] for start, end in zip(starts, ends, strict=True)]
