"""Tokenize documents using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from earlytally.llm import arrays

ID_TYPE = np.dtype("<u4")

_CHUNKS_DDL = "doc_id long, doc_tokens long, start long, length long, ids binary"

# Number of distinct words cached per worker. The cache is cleared once it exceeds this size.
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 128
_SEPARATOR = "^"
# Other letters may normalize to a letter plus a combining mark, which would merge with punctuation.
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = " It's  A\ttest,\r\n\nOf 12 34 ... ! Wörds. \u0301e\x0b語,\x0c. Ending"


def tokenize_to_chunks(
    texts_df: DataFrame, tokenizer_file: str, end_id: int, most: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `most` token ids.

    Returns `doc_id`, `doc_tokens`, and each chunk's `start`, `length` and `ids` (packed as
    little-endian uint32). The tokenizer file is read on the driver; executors do not need it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    per_worker = texts_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    return texts_df.mapInArrow(
        partial(_tokenize_batches, per_worker, end_id, most), _CHUNKS_DDL
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching is safe if the tokenizer drops whitespace, ignores case and splits punctuation from
    words, which is checked with a probe text. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._each([_SEPARATOR])[0]
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocab_items = self._tokenizer.get_vocab().items()
            self._ends_word[
                [token_id for token, token_id in vocab_items if token.endswith(suffix)]
            ] = True
        self._forget()
        probe_ids, _ = self._word_by_word(pa.array([_PROBE_TEXT]))
        self.by_word = np.array_equal(probe_ids, self._each([_PROBE_TEXT])[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offset."""
        if self.by_word:
            return self._word_by_word(texts)
        ids, sizes = self._each(texts.to_pylist())
        return ids, arrays.sizes_to_offsets(sizes)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.Words.spaced(texts)
        parts = arrays.Words.spaced(
            _normalize_words(words.vocabulary.cast(pa.string()))
        )
        cache_indices = self._learn(parts.vocabulary)
        cached_parts = arrays.Words(
            self._words, cache_indices[parts.ids], parts.offsets
        )
        return words.expand(
            *cached_parts.expand(self._ids, arrays.sizes_to_offsets(self._sizes))
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._sizes = np.empty(0, ID_TYPE), np.empty(0, np.int64)

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache unseen words, and return the cache index of every vocabulary word."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        alpha_rows, other_rows = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        encoded = [
            encode(list(words))
            for encode, rows in (
                (self._plain_words, alpha_rows),
                (self._any_words, other_rows),
            )
            for words in batched(vocabulary.take(rows).to_numpy(False), _WORDS_PER_CALL)
        ]
        new_words = vocabulary.take(np.concatenate([alpha_rows, other_rows]))
        cache_indices[np.concatenate([alpha_rows, other_rows])] = len(
            self._words
        ) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        self._sizes = np.concatenate([self._sizes, *(sizes for _, sizes in encoded)])
        return cache_indices

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_each`, but encode alphabetic words in one call and split on end-of-word tokens."""
        ids, _ = self._each([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._any_words(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_each`, but encode all words in one call, with a separator token after each."""
        ids, _ = self._each([f" {_SEPARATOR} ".join([*words, ""])])
        word_ends = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else ()
        )
        if len(word_ends) != len(words):
            return self._each(words)
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts one at a time and return the concatenated ids and per-text token counts."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, ID_TYPE) for text in texts]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ," so that variants of a word share one cache entry."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
    )
    return pc.if_else(
        pc.match_substring_regex(words, _LATIN_WORD_PATTERN), normalized, words
    )


def _tokenize_batches(
    per_worker: Broadcast, end_id: int, most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each worker keeps its copy of a broadcast value, so the word cache is reused across tasks.
    if "encoder" not in per_worker.value:
        per_worker.value["encoder"] = CachingEncoder(per_worker.value["definition"])
    encoder = per_worker.value["encoder"]
    for batch in arrays.split_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // most)
        doc_indices = arrays.offsets_to_segment_ids(
            arrays.sizes_to_offsets(chunk_counts)
        )
        starts = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * most
        lengths = np.minimum(doc_tokens[doc_indices] - starts, most)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_tokens": doc_tokens[doc_indices],
                "start": starts,
                "length": lengths,
                "ids": arrays.pack(ids, arrays.sizes_to_offsets(lengths)),
            }
        )
