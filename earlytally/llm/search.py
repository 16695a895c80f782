"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast in blocks, so candidates are never shuffled. Each task scores its candidates
and builds a histogram per query. The merged histogram identifies the bin containing the k-th score,
and each iteration refines that bin until it holds a single value. A final pass keeps the scores at
or above this threshold. The score matrix is never materialized, and only the top scores are sorted.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    sqrt,
    transform,
    xxhash64,
)

from earlytally.llm import arrays
from earlytally.llm.corpus import read_corpus_table
from earlytally.scratch import get_scratch_dir, stage
from earlytally.storage.files import HadoopFileSystem

_HISTOGRAM_DDL = "query long, wanted long, bin long, n long"
_RESULT_DDL = "query_id long, rank int, vec_id long, score long"

# Below this norm, every inner product and the difference of any two fit in 64 bits.
_MAX_NORM = 2.0**30.9
_MAX_SCORES_PER_BATCH = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of each embedding whose id is divisible by 50."""
    vectors_df = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def quantize(embeddings_df: DataFrame, scale: float = 256) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each component x of `embedding` to floor(scale * x).

    A row is dropped if its id or embedding is null, if a component is null or not finite, or if
    the scaled norm is so large (about 2 ** 31) that its scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    return (
        embeddings_df.select(col("vec_id").cast("long"), scaled.alias("vector"))
        .filter(col("vec_id").isNotNull() & (_vector_norm() < _MAX_NORM))
        .withColumn("vector", transform("vector", lambda x: floor(x)))
    )


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    block_rows: int = 4096,
    bins: int = 512,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all if there are fewer.

    Both inputs must come from `quantize`. Returns `query_id`, 1-based `rank`, `vec_id` and `score`.
    Ties are broken by the smaller id, and candidates with the query's own id are excluded. Shorter
    vectors are zero-padded. Queries are deduplicated, but candidates are not. Other columns are
    ignored, and an empty input produces an empty result.

    About `block_rows` queries are broadcast at a time. `block_rows` and `bins` only affect speed.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be positive, and a histogram needs two bins")
    spark = queries_df.sparkSession
    # Every pass of every block scans the candidates, so stage them to quantize only once.
    candidates_df = stage(candidates_df.select("vec_id", "vector"))
    queries_df = stage(queries_df.select("vec_id", "vector").distinct())
    max_norm = candidates_df.agg(F.max(_vector_norm())).first()[0] or 0.0
    num_blocks = max(math.ceil(queries_df.count() / block_rows), 1)
    output_dir = HadoopFileSystem(spark).session_folder(get_scratch_dir(spark))
    for block_id in range(num_blocks):
        block = queries_df.filter(
            pmod(xxhash64("vec_id", "vector"), num_blocks) == block_id
        ).toArrow()
        search = _Search.begin(block, max_norm, k, bins)
        while (search.low < search.high).any():
            search = _narrow_score_ranges(search, candidates_df)
        _select_top_k(search, candidates_df, k).write.mode("append").parquet(output_dir)
    return spark.read.schema(_RESULT_DDL).parquet(output_dir)


def _vector_norm() -> Column:
    sum_of_squares = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return sqrt(sum_of_squares)


@dataclass(frozen=True)
class _Search:
    """Search state for a block of queries.

    Each query's k-th score is the `wanted`-th highest score in the range [`low`, `high`].
    """

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray
    bins: int

    @classmethod
    def begin(cls, queries: pa.Table, max_norm: float, k: int, bins: int) -> "_Search":
        vectors = _to_matrix(queries["vector"].combine_chunks())
        bound = (np.linalg.norm(vectors, axis=1) * max_norm * 1.001).astype(
            np.int64
        ) + 1
        # Floating point is much faster, and exact as long as every partial sum fits the mantissa.
        if bound.max(initial=0) < 2**53:
            vectors = vectors.astype(np.float64)
        ids = queries["vec_id"].to_numpy()
        return cls(ids, vectors, -bound, bound, np.full(len(ids), k), bins)

    def bin_width(self) -> np.ndarray:
        return (self.high - self.low) // self.bins + 1

    def scores(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's sorted candidate ids and its query-by-candidate score matrix."""
        chunk_size = max(_MAX_SCORES_PER_BATCH // max(len(self.ids), 1), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size).sort_by("vec_id")
                ids = chunk["vec_id"].to_numpy()
                vectors = _to_matrix(chunk["vector"])
                num_dims = min(vectors.shape[1], self.vectors.shape[1])
                products = self.vectors[:, :num_dims] @ vectors[:, :num_dims].T
                yield ids, np.where(
                    self.ids[:, None] == ids, _NO_SCORE, products.astype(np.int64)
                )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _narrow_score_ranges(search: _Search, candidates_df: DataFrame) -> _Search:
    """Narrow each query's range to the bin containing its k-th score. Bin 0 is the highest."""
    bin_window = Window.partitionBy("query").orderBy("bin")
    kth_bins = (
        candidates_df.mapInArrow(
            partial(_build_score_histogram, search), _HISTOGRAM_DDL
        )
        .groupBy("query", "wanted", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(bin_window) - col("n"))
        .filter("above < wanted AND wanted <= above + n")
        .toArrow()
    )
    query_idx, bin_idx, num_above = (
        kth_bins[name].to_numpy() for name in ("query", "bin", "above")
    )
    width = search.bin_width()[query_idx]
    # A query with fewer than k candidates has no such bin; its range collapses below all scores.
    low = search.low.copy()
    high = search.low.copy()
    remaining_k = search.wanted.copy()
    high[query_idx] = search.high[query_idx] - bin_idx * width
    low[query_idx] = np.maximum(high[query_idx] - width + 1, low[query_idx])
    remaining_k[query_idx] -= num_above
    return replace(search, low=low, high=high, wanted=remaining_k)


def _build_score_histogram(
    search: _Search, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(search.ids), search.bins), dtype=np.int64)
    width = search.bin_width()
    for _, scores in search.scores(batches):
        in_range = (scores >= search.low[:, None]) & (scores <= search.high[:, None])
        query_idx = arrays.offsets_to_segment_ids(
            arrays.sizes_to_offsets(in_range.sum(axis=1))
        )
        flat_idx = (
            query_idx * search.bins
            + (search.high[query_idx] - scores[in_range]) // width[query_idx]
        )
        counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)
    # The global k-th score is at least this task's k-th, so prune lower bins before the shuffle.
    num_above = counts.cumsum(axis=1) - counts
    query_idx, bin_idx = np.nonzero((counts > 0) & (num_above < search.wanted[:, None]))
    yield pa.record_batch(
        {
            "query": query_idx,
            "wanted": search.wanted[query_idx],
            "bin": bin_idx,
            "n": counts[query_idx, bin_idx],
        }
    )


def _select_top_k(search: _Search, candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    return (
        candidates_df.mapInArrow(
            partial(_emit_top_k_candidates, search),
            "query long, query_id long, vec_id long, score long",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _emit_top_k_candidates(
    search: _Search, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates scoring above the k-th score, plus ties that could still make the top k."""
    for ids, scores in search.scores(batches):
        ties = scores == search.low[:, None]
        ties &= ties.cumsum(axis=1) <= search.wanted[:, None]
        query_idx, candidate_idx = np.nonzero(ties | (scores > search.low[:, None]))
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": search.ids[query_idx],
                "vec_id": ids[candidate_idx],
                "score": scores[query_idx, candidate_idx],
            }
        )
