"""Deduplicate word windows (n-grams) using level-wise doubling, keeping the first occurrence.

A window can repeat only if both of its halves do. The search therefore starts with short windows
and doubles the length of those that repeat, until no candidates remain or the full window length is
reached. Longer repeats need no extra level because full-length windows cover them.

Documents are shuffled once into shards of a few megabytes, and every level reuses that shuffle. At
each level, a shard looks up which of its distinct fingerprints occur in other shards, so a window
present in every document costs one entry per shard. Intermediate levels only prune candidates and
use 32-bit fingerprints. The final level identifies duplicates using 64 bits plus the bucket bits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, sha2, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from earlytally.llm import arrays
from earlytally.llm.corpus import select_distinct_texts, read_corpus_table
from earlytally.llm.shared_fingerprints import (
    BLOCKS_SCHEMA,
    Inquiry,
    flag_shared_entries,
    make_passthrough_block,
)
from earlytally.llm.spans import SPANS_ARROW_TYPE, SPANS_DDL, between, merge_spans

_RESULT_DDL = (
    f"doc_id long, n_words long, n_removed long, removed {SPANS_DDL}, kept_text string"
)

_MAX_ID = np.iinfo(np.int64).max


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and output checksum."""
    deduped_df = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def remove_repeated_windows(
    docs_df: DataFrame,
    window: int = 20,
    first_length: int = 5,
    shard_bytes: int = arrays.SLICE_BYTES,
    group_blocks: int = 8192,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Text is split on ASCII whitespace and words are compared exactly. Earlier means a smaller
    `doc_id`, or a smaller offset in the same document. Windows are matched against the original
    input, before any removal. Returns `doc_id`, `n_words`, `n_removed`, the `removed` word spans
    and `kept_text`, the remaining words joined by single spaces. `first_length`, `shard_bytes` and
    `group_blocks` (the maximum number of shards a task compares at once) only affect speed and
    memory use.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as one
    document. Null ids sort last. If different texts share an id, neither counts as earlier. Other
    columns are ignored, and an empty input produces an empty result.
    """
    if window < 1 or first_length < 1:
        raise ValueError("window lengths must be positive")
    texts_df = select_distinct_texts(docs_df)
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text").cast("long") + 8)).first()[0] or 0
    )
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    shards = texts_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), num_shards)
    ).groupBy("shard")

    level, grouped_replies = None, None
    for length in level_lengths(window, first_length):
        level = _Level(
            length,
            Inquiry.among(num_shards, group_blocks, by_id=length == window),
            level,
        )
        grouped_replies = _run_level(level, shards, grouped_replies)
    return shards.cogroup(grouped_replies).applyInArrow(
        lambda docs, replies: _remove_duplicate_windows(level, _Shard(docs), replies),
        _RESULT_DDL,
    )


def level_lengths(window: int, first_length: int) -> list[int]:
    """Return each level's window length, from at most `first_length` up to `window`.

    The two halves of an odd-length window overlap by one word.
    """
    lengths = [window]
    while lengths[0] > first_length:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return lengths


@dataclass(frozen=True)
class _Level:
    length: int
    inquiry: Inquiry
    shorter: "_Level | None"


class _Shard:
    """A shard's documents as one array of word hashes, sorted so offsets match across levels."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["shard"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.ranks = self.doc_ids.fill_null(_MAX_ID).to_numpy()
        self.texts = docs["text"].cast(pa.large_binary()).to_pylist()
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, t.split()), np.uint64)
            for t in self.texts
        ]
        self.offsets = arrays.sizes_to_offsets([len(hashes) for hashes in word_hashes])
        self.words = np.concatenate(word_hashes)


class _Candidates:
    """A shard's candidate windows at one level, grouped by hash and sorted by bucket."""

    def __init__(self, level: _Level, shard: _Shard, starts: np.ndarray):
        hashes = arrays.window_hashes(shard.words, level.length)[starts]
        order = np.argsort(hashes)
        self.starts = starts[order]
        self.edges = arrays.run_boundaries(hashes[order])
        self.hashes = hashes[order[self.edges[:-1]]]
        self.copies = np.diff(self.edges)

    def first_starts(self) -> np.ndarray:
        """Return the offset of each distinct window's first occurrence in the shard."""
        return np.minimum.reduceat(self.starts, self.edges[:-1])


def _run_level(
    level: _Level, shards: GroupedData, prev_replies: GroupedData | None
) -> GroupedData:
    """Run one level's cross-shard fingerprint lookup and return the replies grouped by shard."""
    schema = from_arrow_schema(BLOCKS_SCHEMA)
    if prev_replies is None:
        blocks_df = shards.applyInArrow(
            lambda docs: _build_request_blocks(level, docs, None), schema
        )
    else:
        blocks_df = shards.cogroup(prev_replies).applyInArrow(
            lambda docs, replies: _build_request_blocks(level, docs, replies), schema
        )
    return flag_shared_entries(blocks_df, level.inquiry).groupBy("sender")


def _build_request_blocks(
    level: _Level, docs: pa.Table, replies: pa.Table | None
) -> pa.Table:
    """Build a shard's request blocks, preceded by a passthrough bitmap of the candidate offsets."""
    if replies is not None and not len(replies):
        return BLOCKS_SCHEMA.empty_table()
    shard = _Shard(docs)
    starts = arrays.window_starts(shard.offsets, level.length)
    if replies is not None:
        halves, in_other_shard = _restore_candidates(level.shorter, shard, replies)
        is_repeated = np.zeros(len(shard.words), dtype=bool)
        is_repeated[halves.starts] = np.repeat(
            in_other_shard | (halves.copies > 1), halves.copies
        )
        starts = starts[
            is_repeated[starts]
            & is_repeated[starts + level.length - level.shorter.length]
        ]
    if not len(starts):
        return BLOCKS_SCHEMA.empty_table()

    candidates = _Candidates(level, shard, starts)
    if level.inquiry.by_id:
        first_starts = candidates.first_starts()
        entries = arrays.window_hashes(shard.words, level.length, arrays.HASH_BASES[1])[
            first_starts
        ]
        first_ids = shard.ranks[
            arrays.offsets_to_segment_ids(shard.offsets)[first_starts]
        ]
    else:
        entries = candidates.hashes.astype(np.uint32)
        first_ids = None
    routes = level.inquiry.routes(candidates.hashes)

    candidate_mask = np.zeros(len(shard.words), dtype=bool)
    candidate_mask[starts] = True
    mask_block = make_passthrough_block(
        shard.number, np.packbits(candidate_mask).tobytes()
    )
    return pa.concat_tables(
        [mask_block, level.inquiry.blocks(shard.number, routes, entries, first_ids)]
    )


def _restore_candidates(
    level: _Level, shard: _Shard, replies: pa.Table
) -> tuple[_Candidates, np.ndarray]:
    """Rebuild the shard's candidates at `level`, with the reply flag for each distinct window."""
    entries = replies.sort_by("bucket")["entries"]
    candidate_mask = np.unpackbits(np.frombuffer(entries[0].as_py(), np.uint8))
    return (
        _Candidates(level, shard, np.flatnonzero(candidate_mask)),
        arrays.unpack(entries[1:], bool)[0],
    )


def _find_duplicate_starts(
    level: _Level, shard: _Shard, replies: pa.Table
) -> np.ndarray:
    """Return the sorted offsets of the shard's windows that also occur earlier in the corpus."""
    if not len(replies):
        return np.empty(0, dtype=np.int64)
    candidates, in_other_shard = _restore_candidates(level, shard, replies)
    word_to_doc = arrays.offsets_to_segment_ids(shard.offsets)
    first_ranks = shard.ranks[word_to_doc[candidates.first_starts()]]
    text_order = np.argsort(candidates.starts)
    starts = candidates.starts[text_order]
    window_idx = arrays.offsets_to_segment_ids(candidates.edges)[text_order]
    doc_idx = word_to_doc[starts]
    seen_in_same_doc = np.ones(len(starts), dtype=bool)
    seen_in_same_doc[
        np.unique(window_idx * len(shard.texts) + doc_idx, return_index=True)[1]
    ] = False
    seen_in_earlier_doc = in_other_shard[window_idx] | (
        first_ranks[window_idx] < shard.ranks[doc_idx]
    )
    return starts[seen_in_same_doc | seen_in_earlier_doc]


def _remove_duplicate_windows(
    level: _Level, shard: _Shard, replies: pa.Table
) -> pa.Table:
    starts = _find_duplicate_starts(level, shard, replies)
    starts_by_doc = np.split(starts, np.searchsorted(starts, shard.offsets[1:-1]))
    removed_spans = [
        merge_spans(doc_starts - offset, doc_starts - offset + level.length)
        for doc_starts, offset in zip(starts_by_doc, shard.offsets[:-1], strict=True)
    ]
    deduped_texts = [
        b" ".join(b" ".join(words) for words in between(text.split(), spans) if words)
        for text, spans in zip(shard.texts, removed_spans, strict=True)
    ]
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": np.diff(shard.offsets),
            "n_removed": [
                sum(end - start for start, end in spans) for spans in removed_spans
            ],
            "removed": pa.array(removed_spans, SPANS_ARROW_TYPE),
            "kept_text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
        }
    )
