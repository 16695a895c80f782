"""Column expressions for the two change logs: ballot changes and voter updates."""

from pyspark.sql import Column
from pyspark.sql.functions import asc, col, desc_nulls_last

from earlytally.functions.ballots import has_status


def is_delete() -> Column:
    """True if the change is a delete. Never null."""
    return col("op").eqNullSafe("D")


def is_mail_issued() -> Column:
    """True if a non-delete change shows a mail ballot as issued. May be null."""
    return ~is_delete() & has_status("Issued")


def earliest_first(sequence_col: str = "change_id") -> list[Column]:
    """Return the chronological sort order of changes, with `sequence_col` breaking ties."""
    return [asc("changed_at"), asc(sequence_col)]


def latest_first(sequence_col: str = "change_id") -> list[Column]:
    """Return the reverse of `earliest_first`. Rows that were never changed sort last."""
    return [desc_nulls_last("changed_at"), desc_nulls_last(sequence_col)]
