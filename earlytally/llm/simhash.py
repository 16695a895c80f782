"""Near-duplicate document detection using SimHash fingerprints and connected components."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lower,
    lpad,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from earlytally.llm.corpus import document_key, read_corpus_table, select_texts
from earlytally.llm.hamming import find_hamming_edges
from earlytally.operators.components import connected_components
from earlytally.operators.skew import prepare_for_skew_join
from earlytally.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_MAX_SHINGLES_PER_BATCH = 2**16 - 1


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.withColumn("fingerprint", hex_fingerprint)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the row's component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are
    deduplicated before the search, so many exact duplicates cost no more than one document.

    Texts that are null or have no words get fingerprint zero, which is matched like any other. Long
    texts are not truncated. Every input row, including duplicates, produces an output row.
    `component_id` is null only if all ids in the group are null. Other columns are ignored, and an
    empty input produces an empty result.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs_df, shingle_words, max_distance
    )
    components_df = clusters_df.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    members_df = fingerprints_df.join(
        clusters_df.join(prepare_for_skew_join(components_df), "root"), "fingerprint"
    )
    return members_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`.

    Null ids sort last. Ties on id are broken by row content.
    """
    _, clusters_df = _cluster_fingerprints(docs_df, shingle_words, max_distance)
    canonical_keys_df = clusters_df.groupBy("root").agg(
        F.min("first")["key"].alias("key")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return (
        docs_df.select(document_key().alias("key"), struct("*").alias("row"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .join(canonical_keys_df, "key")
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once
    per occurrence, and a text with fewer than `shingle_words` words forms a single shingle.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return fingerprints(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _cluster_fingerprints(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's `first` row and cluster `root`."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError("shingles need a word, and the distance must be from 0 to 15")
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        select_texts(docs_df).select("doc_id", document_key().alias("key"), fingerprint)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    roots_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    clusters_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints_df, clusters_df.withColumn(
        "root", coalesce("root", "fingerprint")
    )
