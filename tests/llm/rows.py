"""Small document DataFrames for the tests. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their internal columns.
CLASHING_COLUMNS = (
    "key",
    "count",
    "score",
    "start",
    "length",
    "shard",
    "kind",
    "fingerprint",
    "toxic",
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with internal ones."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ke lu sha ven or pil da"
) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
