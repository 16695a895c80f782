"""Interpolated Kneser-Ney character models, one per language.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). Spark counts the n-grams and computes their discounted probabilities, without pruning. Small
models are collected into sorted arrays of 64-bit hashes and values, which tasks query by binary
search. Large models stay in Spark and are joined to the texts. Both give the same probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log2,
    map_from_entries,
    right,
    sequence,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from earlytally.llm import arrays
from earlytally.operators.skew import prepare_for_skew_join
from earlytally.scratch import materialize, stage

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16

_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_CONTEXT_EXPR = "left(gram, length(gram) - 1) AS context"
_PARTIAL_SCORES_DDL = (
    "length long, has_letter boolean, bits array<double>, "
    "rare array<struct<gram: string, uses: long>>"
)


@dataclass(frozen=True)
class SortedTable:
    """Lookup table of values keyed by sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, strings: pa.Array, values: np.ndarray) -> "SortedTable":
        """Build a table by summing the values for each distinct string."""
        hashes, inverse = np.unique(arrays.hash_strings(strings), return_inverse=True)
        return cls(hashes, np.bincount(inverse, values, minlength=len(hashes) + 1))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the value of each hash. Missing hashes map to the trailing zero sentinel."""
        return self.values[arrays.find_sorted_indices(self.hashes, hashes)]


@dataclass(frozen=True)
class CharacterModels:
    """In-memory character n-gram models, one per language.

    `shares` holds each n-gram's discounted probability given its context, and `given_out` their
    sum per context. The remaining mass is the backoff weight for the next lower order.
    """

    order: int
    languages: tuple[str, ...]
    shares: tuple[SortedTable, ...]
    given_out: tuple[SortedTable, ...]

    def probabilities(self, ngrams: pa.Array) -> np.ndarray:
        """Return P(last character | context) for each n-gram, with one row per language."""
        result = np.full((len(self.languages), len(ngrams)), 1 / ALPHABET_SIZE)
        for length in range(1, self.order + 1):
            suffixes = pc.utf8_slice_codeunits(
                ngrams, self.order - length
            ).dictionary_encode()
            suffix_ids = suffixes.indices.to_numpy()
            hashes = arrays.hash_strings(suffixes.dictionary)
            contexts = arrays.hash_strings(_ngram_contexts(suffixes.dictionary))
            for row, probs, context_mass in zip(
                result, self.shares, self.given_out, strict=True
            ):
                row[:] = (
                    probs[hashes][suffix_ids]
                    + (1 - context_mass[contexts])[suffix_ids] * row
                )
        return result

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of bits per character, and the length of each text."""
        entropies = np.empty((len(texts), len(self.languages)))
        lengths = np.empty(len(texts), dtype=np.int64)
        for rows in arrays.iter_text_slices(texts, _SLICE_BYTES):
            ngrams = extract_char_ngrams(texts[rows], self.order)
            lengths[rows] = np.diff(ngrams.offsets)
            for lang_idx, bits in enumerate(
                -np.log2(self.probabilities(ngrams.vocabulary))
            ):
                entropies[rows, lang_idx] = np.add.reduceat(
                    bits[ngrams.ids], ngrams.offsets[:-1]
                )
        return entropies / lengths[:, None], lengths

    def measure(self, texts: DataFrame, passthrough_col: str) -> DataFrame:
        """Score each `text`, returning `passthrough_col`, per-language `entropies` and `length`.

        `entropies` is null if the text has no letters or the model has no languages.
        """

        @arrow_udf("entropies array<double>, length long")
        def score_batch(batch: pa.Array) -> pa.Array:
            entropies, lengths = self.cross_entropies(batch)
            is_scorable = pa.array(_has_letters(batch) & bool(self.languages))
            rows = pc.if_else(
                is_scorable, pa.array(entropies.tolist(), pa.list_(pa.float64())), None
            )
            return pa.StructArray.from_arrays([rows, lengths], ["entropies", "length"])

        return texts.select(passthrough_col, score_batch("text").alias("found")).select(
            passthrough_col, "found.*"
        )


@dataclass(frozen=True)
class DistributedCharacterModels:
    """DataFrame-backed version of `CharacterModels`, for models too large for a single process.

    `shares` has one row per `gram` and `given_out` one per `context`, each with a map keyed by
    language. Probabilities for the n-grams in `common` are precomputed and sent to the tasks, so
    only the remaining n-grams of each text are shuffled.
    """

    order: int
    languages: tuple[str, ...]
    shares: DataFrame
    given_out: DataFrame
    common: pa.Array

    def probabilities(self, ngrams: pa.Array) -> np.ndarray:
        """Return P(last character | context) for each n-gram, with one row per language."""
        ngrams_df = self.shares.sparkSession.createDataFrame(pa.table({"gram": ngrams}))
        prob_table = self._interpolated(ngrams_df).toArrow()
        rows = prob_table["probabilities"].take(pc.index_in(ngrams, prob_table["gram"]))
        return (
            pc.list_flatten(rows).to_numpy().reshape(len(ngrams), len(self.languages)).T
        )

    def measure(self, texts: DataFrame, passthrough_col: str) -> DataFrame:
        """Return the same rows as `CharacterModels.measure`, in no guaranteed order."""
        texts = texts.select(
            passthrough_col, xxhash64("text").alias("text_hash"), "text"
        )
        keys = texts.drop("text")
        partial_scores = texts.mapInArrow(
            partial(
                _score_common_ngrams,
                self.order,
                self.common,
                -np.log2(self.probabilities(self.common)),
            ),
            f"{keys.schema.toDDL()}, {_PARTIAL_SCORES_DDL}",
        )
        rare_ngrams = partial_scores.select(*keys.columns, inline("rare"))
        rare_bits = self._interpolated(rare_ngrams).select(
            "gram", transform("probabilities", lambda p: -log2(p)).alias("bits")
        )
        rare_ngrams = rare_ngrams.join(rare_bits, "gram").select(
            *keys.columns, transform("bits", lambda x: x * col("uses")).alias("bits")
        )
        # Duplicate rows are aggregated together, which does not change their bits per character.
        entropies = [
            F.sum(col("bits")[i]) / F.sum("length") for i in range(len(self.languages))
        ]
        return (
            partial_scores.drop("rare")
            .unionByName(rare_ngrams, allowMissingColumns=True)
            .groupBy(*keys.columns)
            .agg(
                when(bool_or("has_letter"), array(*entropies)).alias("entropies"),
                F.max("length").alias("length"),
                F.count("length").alias("copies"),
            )
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(passthrough_col, "entropies", "length")
        )

    def _interpolated(self, ngrams: DataFrame) -> DataFrame:
        """Compute the per-language interpolated `probabilities` of each distinct `gram`.

        Each order joins to the distinct suffixes of the previous order. This limits skew: no join
        key has more rows than there are distinct characters.
        """

        def interpolate(language: Column, lower_order_prob: Column) -> Column:
            discounted_prob, context_mass = (
                coalesce(try_element_at(name, language), lit(0.0))
                for name in ("shares", "given_out")
            )
            return discounted_prob + (1 - context_mass) * lower_order_prob

        ngrams = materialize(ngrams.select("gram").distinct())
        languages = lit(list(self.languages))
        uniform_probs = array_repeat(lit(1 / ALPHABET_SIZE), len(self.languages))
        result = ngrams.sparkSession.range(1).select(lit(""), uniform_probs)
        for length in range(1, self.order + 1):
            result = (
                ngrams.select(right("gram", lit(length)).alias("gram"))
                .distinct()
                .selectExpr("gram", _CONTEXT_EXPR, "substr(gram, 2) AS ending")
                .join(result.toDF("ending", "shorter"), "ending")
                .join(self.given_out, "context", "left")
                .join(self.shares, "gram", "left")
                .select(
                    "gram",
                    zip_with(languages, "shorter", interpolate).alias("probabilities"),
                )
            )
        return stage(result)


def extract_char_ngrams(texts: pa.Array, order: int) -> arrays.Words:
    """Extract the n-gram ending at each character of each text, including a trailing space.

    Texts are lowercased and left-padded with spaces. Runs of ASCII non-letters become one space.
    """
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    prefix = b" " * (order - 1)
    padded = [
        (prefix + b" ".join(t.translate(_NON_LETTER_TO_SPACE).split()) + b" ").decode()
        for t in lowered
    ]
    stream = "".join(padded)
    sizes = np.array([len(text) for text in padded])
    starts = arrays.window_starts(arrays.sizes_to_offsets(sizes), order)
    hashes = arrays.window_hashes(
        np.frombuffer(stream.encode("utf-32-le"), "<u4"), order
    )
    encoded = pa.array(hashes[starts]).dictionary_encode()
    ids = encoded.indices.to_numpy()
    start_by_id = np.empty(len(encoded.dictionary), dtype=np.int64)
    start_by_id[ids] = starts
    ngrams = pa.array(
        [stream[start : start + order] for start in start_by_id.tolist()], pa.string()
    )
    return arrays.Words(
        ngrams, ids.astype(np.int64), arrays.sizes_to_offsets(sizes - order + 1)
    )


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count each `gram` in the `text` column as `uses`, grouped by all other columns."""
    keys = texts.drop("text")
    schema = keys.withColumns({"gram": lit(""), "uses": lit(0).cast("long")}).schema
    return (
        texts.mapInArrow(partial(_count_batch_ngrams, keys.columns, order), schema)
        .groupBy(*keys.columns, "gram")
        .agg(F.sum("uses").alias("uses"))
    )


def fit_character_models(
    counts: DataFrame, order: int, max_entries: int
) -> CharacterModels | DistributedCharacterModels:
    """Fit one model per language from all n-grams in `counts` (`lang`, `gram`, `uses`).

    The models are collected to the driver if they have at most `max_entries` n-grams, and stay
    distributed otherwise. This determines how texts are scored but does not affect probabilities.
    """
    highest_order = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("weight"))
    # Lower orders use continuation counts: the number of distinct preceding characters.
    lower_orders = (
        highest_order.withColumn("length", explode(sequence(lit(2), lit(order))))
        .selectExpr("lang", "right(gram, length) AS gram")
        .distinct()
        .groupBy("lang", substr("gram", lit(2)).alias("gram"))
        .agg(F.count("*").alias("weight"))
    )
    ngrams = materialize(highest_order.unionByName(lower_orders)).selectExpr(
        "*", "length(gram) AS length", _CONTEXT_EXPR
    )
    n1, n2 = (count_if(col("weight") == count) + 1 for count in (1, 2))
    discounts = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    totals = ngrams.groupBy("lang", "context").agg(F.sum("weight").alias("total"))
    entries = (
        ngrams.join(totals, ["lang", "context"])
        .join(prepare_for_skew_join(discounts), ["lang", "length"])
        .selectExpr("lang", "gram", "context", "(weight - discount) / total AS share")
    )
    model_sizes = dict(ngrams.groupBy("lang").count().collect())
    languages = tuple(sorted(model_sizes))
    if sum(model_sizes.values()) <= max_entries:
        return _collect_models(entries.drop("context").toArrow(), order, languages)

    def sum_by_language(key_col: str, output_col: str) -> DataFrame:
        sums = entries.groupBy(key_col, "lang").agg(F.sum("share").alias("share"))
        language_map = map_from_entries(collect_list(struct("lang", "share")))
        return stage(sums.groupBy(key_col).agg(language_map.alias(output_col)))

    frequencies = (
        ngrams.filter(col("length") == order)
        .groupBy("gram")
        .agg(F.sum("weight").alias("uses"))
    )
    common = frequencies.orderBy(desc("uses"), "gram").limit(
        max(max_entries // len(languages), 1)
    )
    return DistributedCharacterModels(
        order,
        languages,
        sum_by_language("gram", "shares"),
        sum_by_language("context", "given_out"),
        common.toArrow()["gram"].combine_chunks(),
    )


def _collect_models(
    entries: pa.Table, order: int, languages: tuple[str, ...]
) -> CharacterModels:
    prob_tables, context_mass_tables = [], []
    for language in languages:
        lang_entries = entries.filter(pc.field("lang") == language)
        ngrams = lang_entries["gram"].combine_chunks()
        probs = lang_entries["share"].to_numpy()
        prob_tables.append(SortedTable.summing(ngrams, probs))
        context_mass_tables.append(SortedTable.summing(_ngram_contexts(ngrams), probs))
    return CharacterModels(
        order, languages, tuple(prob_tables), tuple(context_mass_tables)
    )


def _ngram_contexts(ngrams: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(ngrams, 0, -1)


def _has_letters(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text.as_py())) for text in texts], dtype=bool)


def _score_common_ngrams(
    order: int,
    common: pa.Array,
    common_bits: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the per-language `bits` of each text's `common` n-grams and emit the rest as `rare`."""
    hashes = arrays.hash_strings(common)
    sort_order = np.argsort(hashes)
    # Append a zero sentinel so that rare n-grams contribute no bits here.
    hashes, common_bits = hashes[sort_order], np.pad(
        common_bits[:, sort_order], ((0, 0), (0, 1))
    )
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        ngrams = extract_char_ngrams(batch["text"], order)
        indices = arrays.find_sorted_indices(
            hashes, arrays.hash_strings(ngrams.vocabulary)
        )[ngrams.ids]
        bits = [
            np.add.reduceat(lang_bits[indices], ngrams.offsets[:-1])
            for lang_bits in common_bits
        ]
        pairs = (arrays.offsets_to_segment_ids(ngrams.offsets) << 32 | ngrams.ids)[
            indices < 0
        ]
        pairs, counts = np.unique(pairs, return_counts=True)
        text_ids, ngram_ids = np.divmod(pairs, 1 << 32)
        rare_ngrams = pa.StructArray.from_arrays(
            [ngrams.vocabulary.take(ngram_ids), counts], ["gram", "uses"]
        )
        offsets = arrays.sizes_to_offsets(np.bincount(text_ids, minlength=len(batch)))
        columns = {name: batch[name] for name in batch.schema.names if name != "text"}
        yield pa.record_batch(
            {
                **columns,
                "length": np.diff(ngrams.offsets),
                "has_letter": _has_letters(batch["text"]),
                "bits": np.column_stack(bits).tolist(),
                "rare": pa.ListArray.from_arrays(offsets.astype(np.int32), rare_ngrams),
            }
        )


def _count_batch_ngrams(
    keys: list[str], order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(len(batch))]
        )
        groups = indexed_keys.group_by(keys).aggregate([("row", "list")])
        for group_idx, row_indices in enumerate(groups["row_list"]):
            texts = batch["text"].take(row_indices.values)
            for rows in arrays.iter_text_slices(texts, _SLICE_BYTES):
                ngrams = extract_char_ngrams(texts[rows], order)
                counts = np.bincount(ngrams.ids)
                columns = {
                    key: pa.repeat(groups[key][group_idx], len(counts)) for key in keys
                }
                yield pa.record_batch(
                    {**columns, "gram": ngrams.vocabulary, "uses": counts}
                )
