"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Bytes of text a task processes at once. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 4 << 20

# Odd multipliers for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about `slice_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = run_boundaries((np.cumsum(sizes) - sizes) // slice_bytes)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` column of each holds about `slice_bytes`."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about `SLICE_BYTES`, sized by the last (payload) column."""
    rows = iter(rows)
    while True:
        buffered_rows, size = [], 0
        while size < SLICE_BYTES and (row := next(rows, None)):
            buffered_rows.append(row)
            size += len(row[-1] or b"") + 256
        if not buffered_rows:
            return
        yield pa.record_batch(list(zip(*buffered_rows, strict=True)), schema=schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by integer `keys` so that no group spans two batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        if len(rows):
            last_group_start = int(
                run_boundaries(*[rows[key].to_numpy() for key in keys])[-2]
            )
            pending = rows[last_group_start:]
            if last_group_start:
                yield rows[:last_group_start]
    if pending is not None:
        yield pending


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every window of `length` elements that fits within one segment."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def window_hashes(
    values: np.ndarray, length: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `length` values by window doubling."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < length:
        return values[:0]
    hashes, width = values, 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-width] * np.uint64(pow(base, width, 1 << 64)) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + values[width:]
            width += 1
    hashes = hashes * np.uint64(base)
    return hashes ^ (hashes >> np.uint64(32))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def find_sorted_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than an array."""
    values = np.ascontiguousarray(values)
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `pack`, returning the flat values and the segment offsets."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return values, sizes_to_offsets(
        pc.binary_length(packed).to_numpy() // values.itemsize
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded as indices into a vocabulary.

    Text `i` is ``ids[offsets[i]:offsets[i + 1]]``. Computations that depend only on the word run
    once per vocabulary entry instead of once per occurrence.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of letters and digits, ignoring punctuation."""
        raw_words = cls.spaced(texts)
        lowercased = pc.utf8_lower(raw_words.vocabulary)
        parts = cls._of_lists(pc.split_pattern_regex(lowercased, r"[^\pL\pM\pN]+"))
        return cls(parts.vocabulary, *raw_words.expand(parts.ids, parts.offsets))

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's segment of `values`, with per-text offsets."""
        sizes = np.diff(offsets)[self.ids]
        return (
            values[concat_ranges(offsets[self.ids], sizes)],
            sizes_to_offsets(sizes)[self.offsets],
        )

    @classmethod
    def _of_lists(cls, token_lists: pa.ListArray) -> "Words":
        words = token_lists.flatten()
        offsets = sizes_to_offsets(token_lists.value_lengths().fill_null(0).to_numpy())
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            offsets = sizes_to_offsets(is_nonempty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
