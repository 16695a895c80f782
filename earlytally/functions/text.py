"""Text expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    lit,
    lower,
    ltrim,
    rtrim,
    sha2,
    substring,
    translate,
    url_encode,
)


def folded(text: Column | str) -> Column:
    """Normalize text to emulate a database collation that ignores case and trailing spaces."""
    return lower(rtrim(text))


def folded_word(word: str) -> str:
    """Normalize a Python string in the same way as `folded`."""
    return word.lower().rstrip(" ")


def fold_text(table: DataFrame) -> DataFrame:
    """Apply `folded` to every string column."""
    string_cols = [name for name, dtype in table.dtypes if dtype == "string"]
    return table.withColumns({name: folded(name) for name in string_cols})


def matches_search(name: Column, search_text: Column) -> Column:
    """True if `name` contains `search_text`, ignoring case. An empty search matches even null."""
    return (search_text == "") | contains(lower(name), lower(search_text))


def safe_folder_name(text: Column | str) -> Column:
    """Convert arbitrary text to a readable folder name that is valid on any file system.

    The hash suffix distinguishes names that differ only in case, punctuation or a truncated part.
    """
    slug = translate(substring(url_encode(text), 1, 48), "+%*.", "-___")
    # Spark ignores folders whose names start with an underscore.
    slug = ltrim(slug, lit("_"))
    digest = substring(sha2(text, 256), 1, 16)
    return coalesce(concat(slug, lit("-"), digest), lit("none"))


def resolve_folder_name(spark: SparkSession, text: str | None) -> str:
    """Evaluate `safe_folder_name` for a single value."""
    name = safe_folder_name(lit(text).cast("string"))
    return spark.range(1, numPartitions=1).select(name).first()[0]
