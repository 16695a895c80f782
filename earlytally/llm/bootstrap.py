"""Bootstrapping on a bipartite graph of lexical patterns and the instances they match.

Based on Agichtein and Gravano, "Snowball" (2000), and Riloff and Jones, "Learning Dictionaries for
Information Extraction by Multi-Level Bootstrapping" (1999). A pattern's confidence comes from its
known instances. An accepted pattern propagates its confidence to its other instances, which then
support further patterns. Confidence decays with distance from the seeds, limiting semantic drift.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from earlytally.scratch import materialize


@dataclass(frozen=True)
class ConfidenceConfig:
    """Confidence threshold and smoothing for accepting a pattern.

    A pattern's confidence is the summed confidence of its distinct instances, divided by their
    count plus the smoothing term `doubt`. With the defaults, the minimum for acceptance is eight
    known instances and no unknown ones.
    """

    least_confidence: float = 0.8
    doubt: float = 2.0


def expand_seeds(
    edges: DataFrame, seeds: DataFrame, config: ConfidenceConfig = ConfidenceConfig()
) -> DataFrame:
    """Return every `instance` discovered from the seeds, with its `confidence` (1 for a seed).

    `edges` has `pattern` and `instance`, and `seeds` has `instance`; both are deduplicated.
    Iterates until no new instances are found. A new instance gets its best pattern's confidence.
    """
    edges = materialize(edges.select("pattern", "instance").distinct())
    pattern_sizes = edges.groupBy("pattern").agg(
        (count("*") + config.doubt).alias("size")
    )
    # Decimal sums are exact, so row order cannot affect whether a pattern meets the threshold.
    decimal_type = "decimal(7, 6)"
    seeds = materialize(seeds.select("instance").distinct())
    known_instances = seeds.withColumn("confidence", lit(1).cast(decimal_type))
    while True:
        accepted_patterns = (
            edges.join(known_instances, "instance")
            .groupBy("pattern")
            .agg(F.sum("confidence").alias("support"))
            .join(pattern_sizes, "pattern")
            .select(
                "pattern",
                (col("support") / col("size")).cast(decimal_type).alias("confidence"),
            )
            .filter(col("confidence") >= config.least_confidence)
        )
        new_instances = materialize(
            edges.join(known_instances, "instance", "left_anti")
            .join(materialize(accepted_patterns), "pattern")
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        if new_instances.isEmpty():
            return known_instances
        known_instances = known_instances.unionByName(new_instances)
