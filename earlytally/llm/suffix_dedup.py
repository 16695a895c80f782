"""Remove all occurrences of long repeated byte strings using a sparse suffix array.

Sorting every suffix of a corpus is expensive and unnecessary. In each window of the target length,
the substring with the minimum hash (the minimizer) is the window's *anchor*. It depends only on the
window's bytes, so equal windows have equal anchors at equal offsets, and adjacent windows usually
share one. A *segment* is the byte range covered by the windows that share an anchor.

Segments are partitioned into buckets by anchor. Within a bucket, the suffixes after the anchor and
the reversed prefixes before it are ordered by deep-shallow sorting. The longest common prefixes
(LCP) of adjacent entries in the two orders determine exactly which windows are duplicated.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    xxhash64,
)

from earlytally.llm import arrays
from earlytally.llm.corpus import select_distinct_texts, document_key, read_corpus_table
from earlytally.llm.deep_shallow import common_prefix_length, sort_suffixes
from earlytally.llm.spans import SPANS_ARROW_TYPE, SPANS_DDL, between, merge_spans
from earlytally.operators.skew import prepare_for_skew_join
from earlytally.scratch import stage

# `lead` is the anchor's offset in its segment. Periodic copies extend `trail` bytes past its end.
_ANCHORS_DDL = "key binary, anchor long, start int, lead int, trail int, length int"
_SEGMENTS_DDL = (
    "key binary, anchor long, start int, lead int, trail int, segment binary"
)
_REPEATS_DDL = "key binary, start long, end long"
_RESULT_DDL = f"doc_id long, n_bytes long, removed {SPANS_DDL}, kept binary"

# Number of windows per anchor selection block, sized so that the arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte strings and return each document's counts and output checksum."""
    deduped_df = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_bytes(
    docs_df: DataFrame, length: int = 400, bucket_rows: int = 2048
) -> DataFrame:
    """Remove every string of `length` bytes that occurs more than once in the corpus.

    Texts are processed as UTF-8 bytes. All occurrences are removed, including overlapping ones in
    a document. Matches never cross document boundaries. Returns `doc_id`, `n_bytes`, the merged
    `removed` byte spans and the `kept` bytes, which may be cut inside a multibyte character.

    Buckets with more than `bucket_rows` segments use a distributed aggregation instead of a single
    task, so this threshold only affects speed. Null text is treated as empty, and long texts are
    not truncated. Duplicate rows count as one document. Ids, including nulls, are passed through
    unchanged. Other columns are ignored, and an empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("the length of a repeat must be positive")
    anchor_length = (length + 2) // 3
    texts_df = select_distinct_texts(docs_df).withColumn("key", document_key())
    anchors_df = stage(
        texts_df.mapInArrow(partial(_find_anchors, length, anchor_length), _ANCHORS_DDL)
    )
    buckets_df = (
        anchors_df.groupBy("anchor").agg(count("*").alias("rows")).filter("rows > 1")
    )
    candidates_df = anchors_df.join(prepare_for_skew_join(buckets_df), "anchor")
    is_small_bucket = col("rows") <= bucket_rows

    repeats_df = (
        _fetch_segments(texts_df, candidates_df.filter(is_small_bucket))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_bucket_repeats, length, anchor_length), _REPEATS_DDL)
        .unionByName(
            _find_large_bucket_repeats(
                _fetch_segments(texts_df, candidates_df.filter(~is_small_bucket)),
                length,
            )
        )
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias("repeats"))
    )
    return texts_df.join(repeats_df, "key", "left").mapInArrow(
        _remove_repeated_spans, _RESULT_DDL
    )


def _find_anchors(
    length: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.unpack(batch["text"].cast(pa.large_binary()), np.uint8)
        if len(data) < length:
            continue
        blocks = [
            _find_anchor_runs(data, block_start, length, anchor_length)
            for block_start in range(0, len(data) - length + 1, _BLOCK_SIZE)
        ]
        hashes, anchor_pos, starts, ends = map(
            np.concatenate, zip(*blocks, strict=True)
        )
        # The texts are concatenated, so clip each segment to the document containing its anchor.
        doc_idx = np.searchsorted(offsets, anchor_pos, side="right") - 1
        starts = np.maximum(starts, offsets[doc_idx])
        ends = np.minimum(ends, offsets[doc_idx + 1])
        keep_mask, trails = _collapse_periodic_segments(
            data, doc_idx, hashes, starts, ends
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_idx),
                "anchor": hashes.view(np.int64),
                "start": (starts - offsets[doc_idx]).astype(np.int32),
                "lead": (anchor_pos - starts).astype(np.int32),
                "trail": trails.astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
        ).filter(keep_mask & (ends - starts >= length))


def _collapse_periodic_segments(
    data: np.ndarray,
    doc_idx: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the segments to keep, and each segment's `trail` length.

    Periodic text produces the same segment once per period. The first two segments of such a run
    are enough to detect the repeat, and the second one's `trail` covers the rest.
    """
    candidate_idx = (
        np.flatnonzero((hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])) + 1
    )
    text = data.tobytes()
    is_duplicate = np.zeros(len(starts), dtype=bool)
    is_duplicate[candidate_idx] = [
        text[starts[i] : ends[i]] == text[starts[i - 1] : ends[i - 1]]
        for i in candidate_idx
    ]
    boundaries = np.append(np.flatnonzero(~is_duplicate), len(starts))
    run_ids = arrays.offsets_to_segment_ids(boundaries)
    pos_in_run = np.arange(len(starts)) - boundaries[run_ids]
    return pos_in_run < 2, np.where(
        pos_in_run == 1, ends[boundaries[run_ids + 1] - 1] - ends, 0
    )


def _find_anchor_runs(
    data: np.ndarray, block_start: int, length: int, anchor_length: int
) -> tuple:
    """Return anchor hashes, anchor positions, and segment starts and ends for a block of windows."""
    hashes = arrays.window_hashes(
        data[block_start : block_start + _BLOCK_SIZE + length - 1], anchor_length
    )
    # Pack the position into the low bits so that a sliding minimum finds the leftmost minimum hash.
    minimizers = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    target_width = length - anchor_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    boundaries = arrays.run_boundaries(minimizers)
    anchor_idx = minimizers[boundaries[:-1]].astype(np.uint32).astype(np.int64)
    return (
        hashes[anchor_idx],
        block_start + anchor_idx,
        block_start + boundaries[:-1],
        block_start + boundaries[1:] - 1 + length,
    )


def _fetch_segments(texts_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Fetch the segment bytes for the given anchors. All calls reuse one shuffle of the texts."""
    doc_anchors_df = anchors_df.groupBy("key").agg(
        collect_list(struct("anchor", "start", "lead", "trail", "length")).alias(
            "wanted"
        )
    )
    return texts_df.join(doc_anchors_df, "key").mapInArrow(
        _extract_segments, _SEGMENTS_DDL
    )


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        anchors = pa.Table.from_struct_array(batch["wanted"].flatten())
        anchors = anchors.append_column("row", batch["wanted"].value_parent_indices())
        for chunk in anchors.to_batches(max_chunksize=10_000):
            locations = zip(
                *(chunk[name].to_pylist() for name in ("row", "start", "length"))
            )
            segments = [
                texts[row][start : start + size] for row, start, size in locations
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(chunk["row"]),
                    **{
                        name: chunk[name]
                        for name in ("anchor", "start", "lead", "trail")
                    },
                    "segment": pa.array(segments, pa.binary()),
                }
            )


def _find_bucket_repeats(
    length: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the span covered by each segment's repeated windows, which all overlap at the anchor."""
    context_length = length - anchor_length
    for batch in arrays.rebatch_by_group(batches, "anchor"):
        buckets = defaultdict(list)
        reversed_prefixes = []
        suffixes = []
        rows = zip(batch["segment"].to_pylist(), batch["lead"].to_pylist(), strict=True)
        for row, (segment, lead) in enumerate(rows):
            buckets[segment[lead : lead + anchor_length]].append(row)
            reversed_prefixes.append(segment[:lead][::-1])
            suffixes.append(segment[lead + anchor_length :])
        prefix_rank, prefix_lcp = _build_suffix_array(
            reversed_prefixes, buckets.values()
        )
        suffix_rank, suffix_lcp = _build_suffix_array(suffixes, buckets.values())

        # The window starting `lead` bytes before an anchor is repeated if another segment matches
        # both those `lead` bytes and the rest of the window after the anchor.
        min_lead = np.full(len(batch), context_length)
        max_lead = np.full(len(batch), -1)
        for lead in range(context_length + 1):
            prefix_group = np.cumsum(prefix_lcp < lead)[prefix_rank]
            suffix_group = np.cumsum(suffix_lcp < context_length - lead)[suffix_rank]
            _, window_idx, counts = np.unique(
                suffix_group * (len(batch) + 1) + prefix_group,
                return_inverse=True,
                return_counts=True,
            )
            is_repeated = counts[window_idx] > 1
            min_lead[is_repeated & (max_lead < 0)] = lead
            max_lead[is_repeated] = lead
        anchor_pos = (
            batch["start"].to_numpy().astype(np.int64) + batch["lead"].to_numpy()
        )
        ends = anchor_pos - min_lead + length + batch["trail"].to_numpy()
        spans = pa.record_batch(
            {"key": batch["key"], "start": anchor_pos - max_lead, "end": ends}
        )
        yield spans.filter(max_lead >= 0)


def _build_suffix_array(suffixes: list[bytes], buckets: Iterable[list[int]]) -> tuple:
    """Return each suffix's rank and the LCP array, in which -1 marks the start of a bucket."""
    order, lcp = [], []
    for rows in buckets:
        bucket_suffixes = [suffixes[row] for row in rows]
        sorted_idx = sort_suffixes(bucket_suffixes)
        order += [rows[i] for i in sorted_idx]
        lcp += [
            -1,
            *(
                common_prefix_length(bucket_suffixes[a], bucket_suffixes[b])
                for a, b in pairwise(sorted_idx)
            ),
        ]
    return np.argsort(order), np.array(lcp)


def _find_large_bucket_repeats(segments_df: DataFrame, length: int) -> DataFrame:
    """Compute the same result as `_find_bucket_repeats` for buckets too large for one task.

    Segments are deduplicated, then exploded into windows keyed by a 128-bit digest. This avoids
    sorting and lets Spark pre-aggregate the duplicate counts.
    """
    segment_hash = _digest(col("segment")).alias("kind")
    offsets = sequence(lit(0), octet_length("segment") - length)
    window_hash = _digest(substring("segment", col("offset") + 1, length)).alias(
        "window"
    )
    windows_df = (
        segments_df.groupBy("segment")
        .agg(count("*").alias("copies"))
        .select("*", segment_hash)
        .select("*", explode(offsets).alias("offset"))
        .select("kind", "copies", "offset", window_hash)
    )
    repeated_df = (
        windows_df.groupBy("window")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    offset_ranges_df = (
        windows_df.join(prepare_for_skew_join(repeated_df), "window")
        .groupBy("kind")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )
    start = col("start").cast("long")
    return (
        segments_df.select("key", "start", "trail", segment_hash)
        .join(prepare_for_skew_join(offset_ranges_df), "kind")
        .select(
            "key", start + col("first"), start + col("last") + length + col("trail")
        )
        .toDF("key", "start", "end")
    )


def _digest(data: Column) -> Column:
    return struct(xxhash64(data).alias("high"), xxhash64(lit(1), data).alias("low"))


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        starts, ends = (
            field.to_numpy() for field in batch["repeats"].flatten().flatten()
        )
        offsets = arrays.sizes_to_offsets(
            batch["repeats"].value_lengths().fill_null(0).to_numpy()
        )
        removed_spans = [
            merge_spans(starts[a:b], ends[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        deduped_texts = [
            b"".join(between(*pair)) for pair in zip(texts, removed_spans, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, SPANS_ARROW_TYPE),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
