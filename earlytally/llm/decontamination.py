"""Detection of benchmark items in training text, including edited copies.

Rare word trigrams of the items serve as *seeds*. They are hash-joined to the trigrams of every
document, and Smith-Waterman alignment then scores the passage around the hits against the item.

A trigram's rarity is estimated from the corpus-wide unigram frequencies of its words. Its own count
would be misleading: the more often an item has leaked, the more common its trigrams would appear.
The items are broadcast in size-limited blocks, so the corpus itself is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from earlytally.llm import arrays
from earlytally.llm.alignment import EDIT_PENALTY, MATCH_SCORE, align
from earlytally.llm.corpus import (
    document_key,
    read_corpus_table,
    select_texts,
    text_or_empty,
)
from earlytally.llm.spans import merge_spans
from earlytally.operators.skew import prepare_for_skew_join
from earlytally.scratch import stage

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "key": pa.binary(),
    }
)
_MAX_HITS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of `seed_words` words, so shorter items match nothing. Its estimated
    probability must be at most `seed_chance`, or it must be in the rarer half of its item. Any
    `least_words`-word window left without a seed uses its rarest n-gram: no exact quote is missed.

    A passage is a leak if it reaches the fraction `similarity` of an exact copy's score. This
    threshold is clamped between the scores of `least_words` and `enough_words` matching words, and
    never exceeds the score of an exact copy.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score for a leak of an item with `item_length` words."""
        min_matches = min(
            max(self.similarity * item_length, self.least_words), self.enough_words
        )
        return MATCH_SCORE * min(min_matches, item_length)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document that contains a benchmark item, with the item and matching passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document and item (`item_id`, `text`) that has leaked into it.

    Words are case-insensitive runs of letters and digits. Returns `doc_id`, `item_id`, the best
    passage's `similarity` (1 for an exact copy) and its `start_word` and exclusive `end_word`; ties
    go to the first passage. The corpus is scanned twice per `block_bytes` of items.

    Null or empty texts match nothing, and long texts are not truncated. Items are deduplicated, but
    duplicate documents are each reported. IDs, including nulls, are passed through. Other columns
    are ignored, and an empty table produces no rows.
    """
    return _find_leaks_by_block(docs, items, rules, block_bytes).drop("key")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns."""
    leaked_keys = (
        _find_leaks_by_block(docs, items, rules, block_bytes).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        prepare_for_skew_join(leaked_keys), "key", "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _SeedIndex:
    """A block of items and their seeds, sorted by hash.

    For each seed, `items` holds its item index, `before` the maximum number of words preceding it,
    and `left` the maximum number of words from its start to the end of the item.
    """

    item_ids: list[int | None]
    words: arrays.Words
    hashes: np.ndarray
    items: np.ndarray
    before: np.ndarray
    left: np.ndarray


def _find_leaks_by_block(
    docs: DataFrame, items: DataFrame, rules: LeakRules, block_bytes: int
) -> DataFrame:
    texts = select_texts(docs).withColumn("key", document_key())
    block_results = []
    for block in _iter_item_blocks(items, block_bytes):
        words = arrays.Words.folded(block["text"].combine_chunks())
        word_freqs = _compute_word_frequencies(texts, words.vocabulary)
        seeds = _build_seed_index(
            block["item_id"].to_pylist(), words, word_freqs, rules
        )
        leaks = texts.mapInArrow(
            partial(_align_hits, seeds, rules), from_arrow_schema(_LEAKS_SCHEMA)
        )
        block_results.append(stage(leaks))
    return reduce(DataFrame.unionByName, block_results)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = items.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text").cast("long") + 8)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block in range(num_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()


def _encode_words(texts: pa.Array, vocabulary: pa.Array) -> arrays.Words:
    """Encode words as `vocabulary` indices; out-of-vocabulary words get ``len(vocabulary)``."""
    words = arrays.Words.folded(texts)
    vocab_ids = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    return arrays.Words(vocabulary, vocab_ids[words.ids], words.offsets)


def _compute_word_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the relative corpus frequency of each word in `vocabulary`."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in arrays.split_batches(batches):
            word_ids = _encode_words(batch["text"], vocabulary).ids
            counts += np.bincount(word_ids, minlength=len(counts))
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partition_counts = texts.select("text").mapInArrow(
        count_words, "word long, uses long"
    )
    totals = partition_counts.groupBy("word").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] = totals["uses"].to_numpy()
    return counts[:-1] / max(counts.sum(), 1)


def _build_seed_index(
    item_ids: list[int | None],
    words: arrays.Words,
    word_freqs: np.ndarray,
    rules: LeakRules,
) -> _SeedIndex:
    starts = arrays.window_starts(words.offsets, rules.seed_words)
    probs = math.prod(
        word_freqs[words.ids[starts + i]] for i in range(rules.seed_words)
    )
    # An n-gram with a word absent from the corpus never matches, so it must not displace others.
    starts, probs = starts[probs > 0], probs[probs > 0]
    items = arrays.offsets_to_segment_ids(words.offsets)[starts]
    item_bounds = arrays.run_boundaries(items)
    medians = probs[np.lexsort((probs, items))][
        (item_bounds[:-1] + item_bounds[1:]) // 2
    ]
    is_seed = probs <= np.maximum(
        np.repeat(medians, np.diff(item_bounds)), rules.seed_chance
    )
    is_seed[_select_fallback_seeds(starts, probs, is_seed, rules)] = True
    hashes = arrays.window_hashes(words.ids, rules.seed_words)[starts]
    selected = np.flatnonzero(is_seed)[np.argsort(hashes[is_seed], kind="stable")]
    # Deduplicate seeds within each item so that repetitive items do not multiply their hits.
    seed_bounds = arrays.run_boundaries(hashes[selected], items[selected])
    first = selected[seed_bounds[:-1]]
    last = selected[seed_bounds[1:] - 1]
    item_starts = words.offsets[items[first]]
    item_ends = words.offsets[items[first] + 1]
    extents = (starts[last] - item_starts, item_ends - starts[first])
    return _SeedIndex(item_ids, words, hashes[first], items[first], *extents)


def _select_fallback_seeds(
    starts: np.ndarray, probs: np.ndarray, is_seed: np.ndarray, rules: LeakRules
) -> np.ndarray:
    """Return the `starts` index of the rarest n-gram in each `least_words` window with no seed."""
    width = max(rules.least_words - rules.seed_words + 1, 1)
    non_seeds = np.flatnonzero(~is_seed)
    gap_bounds = arrays.run_boundaries(starts[non_seeds] - np.arange(len(non_seeds)))
    first = non_seeds[arrays.window_starts(gap_bounds, width)]
    return first + probs[first[:, None] + np.arange(width)].argmin(axis=1)


def _iter_seed_hits(
    seeds: _SeedIndex, words: arrays.Words, ngram_size: int
) -> Iterator[tuple]:
    """Yield arrays of seed indices and their positions in `words`, batched by whole items.

    Each item has at most one hit per word, but thousands of items may share a phrase that is
    frequent in the texts, in which case their combined hits would not fit in memory.
    """
    starts = arrays.window_starts(words.offsets, ngram_size)
    oov_cumsum = arrays.sizes_to_offsets(words.ids == len(words.vocabulary))
    starts = starts[oov_cumsum[starts + ngram_size] == oov_cumsum[starts]]
    hashes = arrays.window_hashes(words.ids, ngram_size)[starts]
    matches = np.flatnonzero(arrays.find_sorted_indices(seeds.hashes, hashes) >= 0)
    matches = matches[np.argsort(hashes[matches], kind="stable")]
    run_bounds = arrays.run_boundaries(hashes[matches])

    unique_hashes = hashes[matches[run_bounds[:-1]]]
    first, end = (
        np.searchsorted(seeds.hashes, unique_hashes, side) for side in ("left", "right")
    )
    seed_ids = arrays.concat_ranges(first, end - first)
    run_ids = arrays.offsets_to_segment_ids(arrays.sizes_to_offsets(end - first))
    by_item = np.argsort(seeds.items[seed_ids])
    seed_ids = seed_ids[by_item]
    run_starts = run_bounds[run_ids[by_item]]
    counts = np.diff(run_bounds)[run_ids[by_item]]
    item_bounds = arrays.run_boundaries(seeds.items[seed_ids])
    batch_ids = arrays.sizes_to_offsets(counts)[item_bounds[:-1]] // _MAX_HITS_PER_BATCH
    for batch_slice in starmap(
        slice, pairwise(item_bounds[arrays.run_boundaries(batch_ids)])
    ):
        hit_indices = matches[
            arrays.concat_ranges(run_starts[batch_slice], counts[batch_slice])
        ]
        yield np.repeat(seed_ids[batch_slice], counts[batch_slice]), starts[hit_indices]


def _iter_candidate_passages(
    seeds: _SeedIndex, words: arrays.Words, ngram_size: int
) -> Iterator[tuple]:
    """Yield (document, item, start, end) for each span an alignment through a hit could cover."""
    # Each matching word offsets a limited number of insertions, which bounds the passage length.
    max_expansion = 1 + MATCH_SCORE // EDIT_PENALTY
    for seed_ids, positions in _iter_seed_hits(seeds, words, ngram_size):
        item_idx = seeds.items[seed_ids]
        doc_idx = np.searchsorted(words.offsets, positions, side="right") - 1
        lows = np.maximum(
            positions - max_expansion * seeds.before[seed_ids], words.offsets[doc_idx]
        )
        highs = np.minimum(
            positions + max_expansion * seeds.left[seed_ids], words.offsets[doc_idx + 1]
        )
        order = np.lexsort((item_idx, doc_idx))
        for start, end in pairwise(
            arrays.run_boundaries(doc_idx[order], item_idx[order]).tolist()
        ):
            hits = order[start:end]
            for low, high in merge_spans(lows[hits], highs[hits]):
                yield int(doc_idx[hits[0]]), int(item_idx[hits[0]]), low, high


def _align_hits(
    seeds: _SeedIndex, rules: LeakRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = _encode_words(batch["text"], seeds.words.vocabulary)
        best_matches = {}
        for doc_idx, item_idx, low, high in _iter_candidate_passages(
            seeds, words, rules.seed_words
        ):
            item_words = seeds.words.ids[
                seeds.words.offsets[item_idx] : seeds.words.offsets[item_idx + 1]
            ]
            passage = words.ids[low:high]
            min_score = rules.needed_score(len(item_words))
            passage_vocab = set(passage.tolist())
            if (
                MATCH_SCORE * sum(word in passage_vocab for word in item_words.tolist())
                < min_score
            ):
                continue
            score, start, end = align(item_words, passage)
            similarity = score / (MATCH_SCORE * len(item_words))
            if score >= min_score and similarity > best_matches.get(
                (doc_idx, item_idx), {}
            ).get("similarity", 0):
                best_matches[doc_idx, item_idx] = {
                    "doc_id": batch["doc_id"][doc_idx].as_py(),
                    "item_id": seeds.item_ids[item_idx],
                    "similarity": similarity,
                    "start_word": low + start - words.offsets[doc_idx],
                    "end_word": low + end - words.offsets[doc_idx],
                    "key": batch["key"][doc_idx].as_py(),
                }
        yield pa.RecordBatch.from_pylist(list(best_matches.values()), _LEAKS_SCHEMA)
