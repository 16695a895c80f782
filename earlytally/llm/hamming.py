"""Near-neighbor search over 64-bit fingerprints by Hamming distance.

The bits are split into radius + 1 bands. By the pigeonhole principle, two fingerprints within the
radius match on at least one band and so share a bucket. A bucket that is too large for one task is
split recursively on its remaining bits. Comparisons within a bucket use bit slicing.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, from_json, lit

from earlytally.llm import arrays
from earlytally.operators.skew import prepare_for_skew_join
from earlytally.scratch import materialize

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 512
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs in `radius`.

    `fingerprints` has a single column, `fingerprint`, with distinct values. Each bucket produces
    fewer edges than it has members. `bucket_rows` affects only performance.
    """
    # A bucket above this size has more free bits than the radius, so splitting it makes progress.
    bucket_rows = max(bucket_rows, 2**radius)
    oversized, masks, final_buckets = (
        fingerprints.withColumn("parent", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        masks_json = json.dumps(
            {mask: _extend_mask(mask, radius + 1) for mask in masks}
        )
        child_masks = from_json(lit(masks_json), "map<string, array<long>>")[
            col("parent").cast("string")
        ]
        members = oversized.withColumn("mask", explode(child_masks)).selectExpr(
            "mask", "fingerprint & mask AS bits", "fingerprint"
        )
        bucket_sizes = members.groupBy("mask", "bits").count().filter("count > 1")
        members = materialize(
            members.join(prepare_for_skew_join(bucket_sizes), ["mask", "bits"])
        )
        final_buckets.append(members.filter(col("count") <= bucket_rows).drop("count"))
        oversized = members.filter(col("count") > bucket_rows).selectExpr(
            "fingerprint", "mask AS parent"
        )
        # Safe to collect: there are at most (radius + 1) ** depth masks, regardless of row count.
        masks = [row.parent for row in oversized.select("parent").distinct().collect()]
    return (
        reduce(DataFrame.unionByName, final_buckets)
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits", "fingerprint")
        .mapInArrow(partial(_find_bucket_edges, radius), "one long, other long")
    )


def find_near_pairs(fingerprints: np.ndarray, ends: np.ndarray, radius: int) -> tuple:
    """Return all index pairs ``i < j < ends[i]`` whose Hamming distance is at most `radius`.

    A block of 64 fingerprints is stored as 64 words, one per bit plane. A single XOR then compares
    one bit of a query with the whole block, and the 64 distances are accumulated in bit-sliced
    carry-save counters. A block is pruned once all of its counters have overflowed.
    """
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < ends)
    first_blocks = (queries + 1) // _LANES
    block_counts = (ends[queries] - 1) // _LANES - first_blocks + 1
    query, block = np.repeat(queries, block_counts), arrays.concat_ranges(
        first_blocks, block_counts
    )
    active_lanes = _low_lanes_mask(ends[query] - block * _LANES) & ~_low_lanes_mask(
        query + 1 - block * _LANES
    )

    # Initialize the counters so that they overflow at a distance of radius + 1.
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counters = [
        np.full(len(query), _ALL_LANES_MASK * (initial_count >> bit & 1))
        for bit in range(width)
    ]
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        query_bits = fingerprints[query]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[p][block] ^ _ALL_LANES_MASK * (query_bits >> p & 1)
                for p in (plane, plane + 1)
            )
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | counters[0] & partial_sum
            counters[0] ^= partial_sum
            for bit in range(1, width):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            active_lanes &= ~carry
        active_blocks = np.flatnonzero(active_lanes)
        query, block, active_lanes, *counters = (
            x[active_blocks] for x in (query, block, active_lanes, *counters)
        )
    hit, lane = np.nonzero(_unpack_bits(active_lanes))
    return query[hit], block[hit] * _LANES + lane


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Return `mask` extended by each of `num_bands` even splits of its free bits, as int64."""
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    band_masks = (
        sum(1 << bit for bit in free_bits[band::num_bands]) for band in range(num_bands)
    )
    return [((mask | band_mask) + 2**63) % 2**64 - 2**63 for band_mask in band_masks]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[p, b]`` holds bit `p` of each fingerprint in block `b`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _low_lanes_mask(num_lanes: np.ndarray) -> np.ndarray:
    partial_mask = ~(
        _ALL_LANES_MASK << np.clip(num_lanes, 0, _LANES - 1).astype(np.uint64)
    )
    return np.where(num_lanes >= _LANES, _ALL_LANES_MASK, partial_mask)


def _find_bucket_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_group(batches, "mask", "bits"):
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_bounds = arrays.run_boundaries(
            batch["mask"].to_numpy(), batch["bits"].to_numpy()
        )
        ends = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
        roots = _find_component_roots(
            len(batch), *find_near_pairs(fingerprints.view(np.uint64), ends, radius)
        )
        edges = pa.record_batch({"one": fingerprints, "other": fingerprints[roots]})
        yield edges.filter(roots != np.arange(len(batch)))


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
