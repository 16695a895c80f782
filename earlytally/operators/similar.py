"""An exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment intact and shift it
by at most k positions. Candidate matches can therefore be found with an equi-join on segments,
as in Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2012).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
)


def fuzzy_match(texts: DataFrame, dictionary: DataFrame, max_edits: int) -> DataFrame:
    """Return each `text` and dictionary `entry` pair within `max_edits`, with its `distance`."""
    num_segments = max_edits + 1
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))

    def extract_segment(source_col: str, shift: Column) -> Column:
        start = expr(f"entry_length * piece_no DIV {num_segments}")
        end = expr(f"entry_length * (piece_no + 1) DIV {num_segments}")
        return substring(source_col, greatest(start + shift, lit(0)) + 1, end - start)

    join_keys = ["entry_length", "piece_no", "piece"]
    indexed = (
        dictionary.select("entry", length("entry").alias("entry_length"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", extract_segment("entry", lit(0)))
    )
    probes = (
        texts.select("text", offsets.alias("growth"))
        .withColumn("shift", offsets)
        # Edits before a segment shift it; edits after it explain the remaining length difference.
        .filter(f"abs(shift) + abs(growth - shift) <= {max_edits}")
        .withColumn("entry_length", length("text") - col("growth"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", extract_segment("text", col("shift")))
    )
    return (
        probes.join(indexed, join_keys)
        .select(
            "text", "entry", levenshtein("text", "entry", max_edits).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )
