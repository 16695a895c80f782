"""Hierarchical multi-length packing of documents into training sequences.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the shortest
tier that fits it. Documents beyond the longest tier are split into full windows and a remainder,
which is assigned the same way. Tiers are packed longest first, and gaps in long windows are filled
from the shorter tiers. Sequences of the same tier and similar attention cost are then grouped into
training steps to balance the load across devices.

Only the length histogram is collected to the driver. Spark ranks the chunks of each length and
joins them to the small packing plan built from that histogram.
"""

import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from earlytally.llm.corpus import select_distinct_texts, read_corpus_table
from earlytally.llm.packing_plan import Slot, plan_slots
from earlytally.llm.tokens import ID_TYPE, tokenize_to_chunks
from earlytally.scratch import stage

TOKENIZER_FILE = "word_bpe_49k.json"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in sequences of at most 2048 tokens."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that a data loader can verify each piece."""
    leading_cols = ("doc_id", "start", "length")
    return pieces.select(
        *leading_cols,
        crc32("ids").alias("ids_crc32"),
        *pieces.drop(*leading_cols).columns,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
    tiers: Sequence[int] = (512, 1024, 2048),
    step_tokens: int = 16_384,
) -> DataFrame:
    """Tokenize the documents, append `eos_id` to each, and pack all tokens into sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, `sequence_id` and `offset`, the sequence's `tier` and `step_id`, and `ids` as
    little-endian uint32 values. All sequences but one match their tier length exactly. Documents
    are split only if they exceed the longest tier or to fill gaps left by whole documents. Each
    step holds `step_tokens`, except the last of a tier. Steps are ordered by cost, so shuffle them
    before training.

    The tokenizer defaults to a file in the `TOKENIZER_DIR` directory. Null text is treated as empty
    and yields only `eos_id`, and long texts are not truncated. Rows are deduplicated. Ids may be
    null and are only used to order chunks of equal length, so the result does not depend on
    partitioning. Other columns are ignored, and empty input gives empty output.
    """
    if min(tiers) < 1 or step_tokens < max(tiers):
        raise ValueError("tiers must be positive, and a step must hold the longest")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = stage(
        tokenize_to_chunks(
            select_distinct_texts(docs), tokenizer_file, eos_id, max(tiers)
        )
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = _slots_to_dataframe(
        docs.sparkSession, plan_slots(histogram, tiers, step_tokens)
    )

    overlaps_slot = expr(
        "length = chunk_length AND position < end AND position + length > begin"
    )
    return (
        _with_token_offsets(chunks, max(histogram.values(), default=1))
        .join(broadcast(slots), overlaps_slot)
        .withColumn("low", expr("greatest(position, begin) + shift"))
        .withColumn("high", expr("least(position + length, end) + shift"))
        .withColumn(
            "turn", expr("explode(sequence(low div room, (high - 1) div room))")
        )
        .withColumn("low", expr("greatest(low, turn * room)"))
        .withColumn("length", expr("least(high, (turn + 1) * room) - low"))
        .withColumn("skipped", expr("low - shift - position"))
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "length",
            "doc_tokens",
            "first_sequence + turn AS sequence_id",
            "offset + low - turn * room AS offset",
            "tier",
            f"(first_sequence + turn + step_shift) div ({step_tokens} div tier) AS step_id",
            f"substring(ids, skipped * {ID_TYPE.itemsize} + 1, length * {ID_TYPE.itemsize}) AS ids",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids` and piece `lengths` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    keys = ("sequence_id", "step_id", "tier")
    return (
        pieces.groupBy(*keys)
        .agg(sorted_pieces.alias("pieces"))
        .select(*keys, col("pieces.length").alias("lengths"), ids.alias("ids"))
    )


def _slots_to_dataframe(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    schema = pa.schema([(name, pa.int64()) for name in Slot._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([slot._asdict() for slot in slots], schema)
    )


def _with_token_offsets(chunks: DataFrame, max_chunks_per_length: int) -> DataFrame:
    """Add `position`, the offset of each chunk's first token among all chunks of the same length.

    Lengths can be heavily skewed, as full windows alone may be most of the corpus. Each length is
    therefore hashed into about sqrt(`max_chunks_per_length`) blocks, which limits the partitions of
    both window functions to about that many rows.
    """
    num_blocks = round(max_chunks_per_length**0.5)
    chunks = chunks.withColumn(
        "block", pmod(xxhash64("doc_id", "doc_tokens", "start"), num_blocks)
    )
    length_window = Window.partitionBy("length").orderBy("block")
    block_offsets = (
        chunks.groupBy("length", "block")
        .count()
        .withColumn("before", F.sum("count").over(length_window) - col("count"))
    )
    block_window = Window.partitionBy("length", "block").orderBy(
        "doc_id", "doc_tokens", "start", "ids"
    )
    rank = col("before") + row_number().over(block_window) - 1
    chunks_with_offsets = chunks.join(block_offsets, ["length", "block"])
    return chunks_with_offsets.withColumn("position", rank * col("length"))
