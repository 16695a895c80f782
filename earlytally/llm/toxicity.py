"""Score toxicity with a factorization machine over hashed terms.

A text's terms are its words and their prefixes, which act as language-independent stems. A repeated
term adds a separate feature, since a single occurrence of a stem may be noise. The model learns
both per-term weights and pairwise interactions, such as an insult co-occurring with the name of a
group, which a linear model cannot capture.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    floor,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from earlytally.llm import arrays
from earlytally.llm.corpus import (
    in_fold,
    read_corpus_table,
    select_texts,
    text_or_empty,
)
from earlytally.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from earlytally.scratch import materialize

THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7)

_SLICE_BYTES = arrays.SLICE_BYTES // 2


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for model evaluation."""
    return in_fold(3, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over the sorted term hashes in `terms`, plus shared hash buckets.

    All other terms are hashed into `buckets` buckets, which are indexed after the terms. `used`
    holds the term or bucket index of each model feature.
    """

    terms: np.ndarray
    buckets: int
    used: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic, assuming balanced classes."""

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            feature_map = arrays.find_sorted_indices(
                self.used, np.arange(len(self.terms) + self.buckets)
            )
            for rows in arrays.iter_text_slices(texts, _SLICE_BYTES):
                active_features = _extract_features(
                    texts[rows], self.terms, feature_map
                )
                scores[rows] = self.machine.probabilities(
                    len(texts[rows]), *active_features
                )
            return pa.array(scores)

        return score_udf(text)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, using only its text and without a shuffle.

    Null or empty text scores the same as a text with no known terms, and long texts are not
    truncated. Duplicate rows and null ids are scored normally, other columns are ignored, and empty
    input produces empty output.
    """
    return select_texts(docs_df).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs_df` that score below `threshold`, keeping all columns."""
    return docs_df.filter(model.score(text_or_empty()) < threshold)


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rows_per_class: int = 15_000,
    features: int = 4096,
    training: TrainingConfig = TrainingConfig(),
    buckets: int = 8192,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in `labels_df` (`doc_id`, `toxic`).

    Training uses a deterministic sample of at most `rows_per_class` full texts per class. Half of
    the `features` are the most discriminative terms. The rest are the most frequent terms, which
    may matter only in interactions. All remaining terms are hashed into `buckets` shared features,
    so none is dropped. One bit per feature and sampled text is collected to the driver.

    Null ids and labels are ignored, an id with both labels counts as toxic, and an id with multiple
    texts uses the lexicographically greatest. If either class is missing, the score is constant.
    """
    if buckets < 1:
        raise ValueError(
            "the terms without a feature of their own need at least one bucket"
        )
    examples_df = materialize(_sample_per_class(docs_df, labels_df, rows_per_class))
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        log_odds = np.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
        constant_model = FactorizationMachine(
            log_odds, np.empty(0), np.empty((0, training.rank))
        )
        return ToxicityModel(
            np.empty(0, np.uint64), buckets, np.empty(0, np.int64), constant_model
        )

    terms, g_statistics = _select_terms(
        examples_df, class_counts[0], class_counts[1], features
    )
    encoded = examples_df.mapInArrow(
        partial(_build_feature_bitmaps, terms, buckets), "toxic int, bitmap binary"
    )
    encoded = encoded.toArrow().sort_by(
        [("toxic", "ascending"), ("bitmap", "ascending")]
    )
    bitmaps = arrays.unpack(encoded["bitmap"], np.uint8)[0].reshape(len(encoded), -1)
    # Adaptive lasso: terms that are less predictive on their own get a larger L1 penalty.
    penalty_weights = 1 / (1 + np.pad(g_statistics, (0, buckets)))
    fm_model = fit_factorization_machine(
        bitmaps, encoded["toxic"].to_numpy(), penalty_weights, training
    )
    return ToxicityModel(terms, buckets, *fm_model.pruned())


def _sample_per_class(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_class: int
) -> DataFrame:
    labeled_df = materialize(
        labels_df.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(select_texts(docs_df).select("doc_id").distinct(), "doc_id")
    )
    class_counts = dict(labeled_df.groupBy("toxic").count().collect())
    # Downsample first so the task that applies the limit receives few more rows than it needs.
    sample_key = pmod(xxhash64("doc_id"), 2**52) / 2**52
    clean_df, toxic_df = (
        labeled_df.filter(
            (col("toxic") == label)
            & (sample_key * class_counts.get(label, 0) < 2 * rows_per_class)
        )
        .orderBy(sample_key, "doc_id")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sampled_df = select_texts(docs_df).join(
        broadcast(clean_df.unionByName(toxic_df)), "doc_id"
    )
    return (
        sampled_df.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def _select_terms(
    examples_df: DataFrame, num_clean: int, num_toxic: int, features: int
) -> tuple:
    """Return the sorted hashes of the selected terms and their G statistics against the label."""
    toxic_rate = num_toxic / (num_clean + num_toxic)
    doc_freq = col("texts")
    toxic_doc_freq = col("in_toxic")
    docs_without_term = num_clean + num_toxic - doc_freq
    cells = [
        (toxic_doc_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_doc_freq, doc_freq * (1 - toxic_rate)),
        (num_toxic - toxic_doc_freq, docs_without_term * toxic_rate),
        (num_clean - doc_freq + toxic_doc_freq, docs_without_term * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        when(n > 0, n * log(n / expected)).otherwise(0) for n, expected in cells
    )
    counts_df = materialize(
        examples_df.mapInArrow(_count_terms, "term long, texts long, in_toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("in_toxic").alias("in_toxic"))
        .withColumn("evidence", g_statistic)
    )
    selected = pa.concat_tables(
        _top_terms(counts_df, metric, features // 2) for metric in ("evidence", "texts")
    )
    terms, rows = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    return terms, selected["evidence"].to_numpy()[rows]


def _top_terms(counts_df: DataFrame, metric: str, k: int) -> pa.Table:
    """Return the top `k` terms by `metric`, prefiltered by a coarse histogram to limit sorting."""
    bin_index = floor(log1p(metric) * 8)
    min_bin = -1
    running_count = 0
    for min_bin, term_count in sorted(
        counts_df.groupBy(bin_index).count().collect(), reverse=True
    ):
        if (running_count := running_count + term_count) >= k:
            break
    return (
        counts_df.filter(bin_index >= min_bin)
        .orderBy(desc(metric), "term")
        .limit(k)
        .toArrow()
    )


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of even-valued hashes per word: the full word, then its stems.

    The full word's hash is inverted to distinguish it from an identical stem.
    """
    stems = [
        pc.utf8_slice_codeunits(vocabulary, 0, n).dictionary_encode()
        for n in STEM_LENGTHS
    ]
    hashes = [
        arrays.hash_strings(stem.dictionary)[stem.indices.to_numpy()] for stem in stems
    ]
    return np.column_stack([~arrays.hash_strings(vocabulary), *hashes]) << 1


def _with_repeat_hashes(terms: np.ndarray) -> np.ndarray:
    """Interleave each term hash with the odd-valued hash that represents a repeat of that term."""
    return np.column_stack([terms, terms | 1]).ravel()


def _find_term_occurrences(
    words: arrays.Words, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, index into the `_with_repeat_hashes` output) pairs.

    `term_ids` has one row of term ids per word, where -1 means no term.
    """
    # A short word's stems are identical, which must not count as a repeat.
    is_valid = (term_ids >= 0) & (np.diff(term_ids, axis=1, prepend=-1) != 0)
    values, offsets = words.expand(
        2 * term_ids[is_valid], arrays.sizes_to_offsets(is_valid.sum(axis=1))
    )
    pairs = np.sort(arrays.offsets_to_segment_ids(offsets) << 32 | values)
    boundaries = arrays.run_boundaries(pairs)
    unique_pairs = pairs[boundaries[:-1]]
    return np.divmod(
        np.concatenate([unique_pairs, unique_pairs[np.diff(boundaries) > 1] + 1]),
        1 << 32,
    )


def _extract_features(
    texts: pa.Array, terms: np.ndarray, feature_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs.

    `feature_map` holds the feature index of each term and then each bucket, or -1 if it is unused.
    """
    words = arrays.Words.folded(texts)
    hashes, term_ids = np.unique(_hash_terms(words.vocabulary), return_inverse=True)
    hashes = _with_repeat_hashes(hashes)
    known_indices = arrays.find_sorted_indices(terms, hashes)
    bucket_ids = (
        arrays.window_hashes(hashes, 1) % (len(feature_map) - len(terms))
    ).astype(np.int64)
    feature_ids = feature_map[
        np.where(known_indices >= 0, known_indices, len(terms) + bucket_ids)
    ]
    is_used = (feature_ids.reshape(-1, 2) >= 0).any(axis=1)
    text_indices, hash_indices = _find_term_occurrences(
        words, np.where(is_used[term_ids], term_ids, -1)
    )
    feature_ids = feature_ids[hash_indices]
    pairs = np.sort((text_indices << 32 | feature_ids)[feature_ids >= 0])
    return np.divmod(pairs[arrays.run_boundaries(pairs)[:-1]], 1 << 32)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        words = arrays.Words.folded(batch["text"])
        terms, term_ids = np.unique(_hash_terms(words.vocabulary), return_inverse=True)
        terms = _with_repeat_hashes(terms)
        text_indices, term_indices = _find_term_occurrences(words, term_ids)
        is_toxic = batch["toxic"].to_numpy()[text_indices] == 1
        counts = {
            "term": terms.view(np.int64),
            "texts": np.bincount(term_indices, minlength=len(terms)),
            "in_toxic": np.bincount(term_indices[is_toxic], minlength=len(terms)),
        }
        yield pa.record_batch(counts).filter(counts["texts"] > 0)


def _build_feature_bitmaps(
    terms: np.ndarray, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feature_map = np.arange(len(terms) + buckets)
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        feature_matrix = np.zeros((len(batch), len(feature_map)), dtype=bool)
        feature_matrix[_extract_features(batch["text"], terms, feature_map)] = True
        bitmaps = pa.array(map(bytes, np.packbits(feature_matrix, axis=1)), pa.binary())
        yield pa.record_batch({"toxic": batch["toxic"], "bitmap": bitmaps})
