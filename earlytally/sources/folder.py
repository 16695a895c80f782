"""Readers for input tables stored as ``<table>.parquet`` files or directories under `data_dir`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earlytally.operators.parallel import run_concurrently
from earlytally.schemas import INPUT_SCHEMAS
from earlytally.sources.conform import conform
from earlytally.storage.files import HadoopFileSystem


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, strict: bool = False
) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    The file schema is inferred and validated, because passing the declared schema to the reader
    would fill missing columns with nulls. The DataFrame covers only files that exist at call time.
    """
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return conform(raw_df, INPUT_SCHEMAS[name], name, strict=strict)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables concurrently and return them in the order of `names`."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    Existing files are validated against that schema first.
    """
    if not HadoopFileSystem(spark).is_empty_folder(f"{data_dir}/{name}.parquet"):
        read_table(spark, data_dir, name, strict=True)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
