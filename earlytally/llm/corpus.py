"""Corpus table readers and the document keys shared by the operators.

A document is a row with `doc_id` and `text`. IDs should be unique, but no operator relies on that:
results are joined back to their rows on the ID combined with a hash of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lpad,
    unhex,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate the rows of `select_texts`. Texts are shuffled only if an ID is duplicated."""
    texts = select_texts(docs)
    ids_are_unique = texts.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return texts if ids_are_unique else texts.distinct()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a compact, non-null join key that is equal for rows with the same ID and text."""
    doc_id = coalesce(F.hex(col("doc_id").cast("long")), lit(""))
    text_hash = lpad(F.hex(xxhash64(text_or_empty())), 16, "0")
    return coalesce(concat(unhex(text_hash), unhex(doc_id)), lit(b""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC32 of `doc_id` as a string is `fold` mod `num_folds`; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))
