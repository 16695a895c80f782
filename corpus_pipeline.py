"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All
stages except the last return only the `documents` columns. Null text is treated as empty, nulls in
any column are preserved, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from earlytally.llm import decontamination, packing, pii, simhash, toxicity
from earlytally.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from earlytally.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on labels outside the holdout set.

    Predictions depend only on the text, so duplicate rows get the same result and null ids have no effect.
    """
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~toxicity.is_held_out()
    )
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), toxicity.fit_toxicity_model(docs, train_labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Null ids sort last, and ties are broken by content. Exact duplicates belong to the same cluster,
    and all texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents that contain a copy of a benchmark item.

    Each row's text is checked independently of its id, so duplicate rows get the same result.
    """
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_items
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and adjust `n_chars` by the change in text length.

    All rows are preserved, including duplicates. Overlapping spans are merged into a single mask.
    """
    docs = docs.select(*DOCUMENT_COLUMNS, length("text").alias("unmasked_chars"))
    n_chars = col("n_chars") + length("text") - col("unmasked_chars")
    masked_docs = pii.mask_pii(docs).withColumn("n_chars", coalesce(n_chars, "n_chars"))
    return masked_docs.select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids.

    Duplicate rows are packed once, and empty text produces only the EOS token.
    """
    return packing.with_checksums(packing.pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_leaks),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and reading it back."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs
