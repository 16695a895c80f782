"""Safeguards that keep voter PII out of publicly served directories."""

from pyspark.sql import SparkSession

from earlytally.storage.files import HadoopFileSystem

_PUBLISHED_MARKER = ".published"


def mark_public(spark: SparkSession, directory: str) -> None:
    """Write a marker file that flags `directory` as publicly served."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(f"{directory}/{_PUBLISHED_MARKER}"):
        fs.write_text(f"{directory}/{_PUBLISHED_MARKER}", "")


def require_private(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if `path` or any of its ancestor directories is marked as public."""
    fs = HadoopFileSystem(spark)
    if any(
        fs.exists(f"{directory}/{_PUBLISHED_MARKER}")
        for directory in fs.enclosing_folders(path)
    ):
        raise ValueError(
            f"{path} is inside the public dashboard, and this table may name voters"
        )
