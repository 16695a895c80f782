"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from earlytally.storage.files import HadoopFileSystem

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "EARLYTALLY_LOCAL_SCRATCH"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local mode may leave it unset.

    Local mode falls back to `LOCAL_SCRATCH_ENV_VAR`, then to a subdirectory of the warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        scratch_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR, default_dir)
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return `out_dir` if given, otherwise a unique path under the scratch directory."""
    if out_dir is not None:
        return str(out_dir)
    default_dir = f"{get_scratch_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    log.info("no output folder was given; writing to %s", default_dir)
    return default_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the scratch directory so it survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in a new subdirectory of `parent_dir` or the scratch directory.

    This gives Spark accurate size statistics, so it broadcasts the result if and only if it is
    small. Without a `parent_dir`, the files are deleted when the application exits.
    """
    spark = df.sparkSession
    parent_dir = parent_dir or HadoopFileSystem(spark).session_folder(
        get_scratch_dir(spark)
    )
    path = f"{parent_dir}/rows-{uuid.uuid4().hex}"
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)


def stage_partitions(
    df: DataFrame, partition_id: Column, num_partitions: int, parent_dir: str
) -> list[DataFrame]:
    """Stage `df` in one pass as `num_partitions` DataFrames, split by zero-based `partition_id`."""
    path = f"{parent_dir}/parts-{uuid.uuid4().hex}"
    indexed_df = df.withColumn("staged_part", partition_id)
    writer = indexed_df.write.option("parquet.compression.codec.zstd.level", 1)
    writer.parquet(path, partitionBy="staged_part", compression="zstd")
    staged_df = df.sparkSession.read.schema(indexed_df.schema).parquet(path)
    return [
        staged_df.filter(f"staged_part = {i}").drop("staged_part")
        for i in range(num_partitions)
    ]
