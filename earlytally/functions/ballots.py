"""Column expressions for classifying and ranking records in the ballot list."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from earlytally.rules import STANDARD_RULES, Rules


def has_status(*statuses: str) -> Column:
    """True if the record has one of the statuses; null if it has no status."""
    return col("ballot_status").isin(*statuses)


def has_receipt() -> Column:
    """True if the ballot has a receipt date."""
    return isnotnull("ballot_receipt_date")


def has_id() -> Column:
    """True if the record has a voter ID."""
    return isnotnull("identification_number")


def has_election_name() -> Column:
    """True if the record has an election name."""
    return isnotnull("election_name")


def receipt_day() -> Column:
    """Return the date on which the ballot was received."""
    return to_date("ballot_receipt_date")


def is_live(rules: Rules = STANDARD_RULES) -> Column:
    """True if the record has a non-void status; null if it has no status."""
    return ~has_status(*rules.void_statuses)


def is_ongoing(rules: Rules = STANDARD_RULES) -> Column:
    """True if the voter gets a mail ballot in every election. Never null."""
    return isnotnull("ongoing") & col("ongoing").isin(*rules.ongoing_flags)


def channel(rules: Rules = STANDARD_RULES) -> Column:
    """Return 'InPerson' or 'Mail' for a cast ballot, else null, based only on its status."""
    in_person = has_status(*rules.in_person_statuses)
    by_mail = has_status(*rules.mail_statuses)
    return when(in_person, "InPerson").when(by_mail, "Mail")


def is_voted(rules: Rules = STANDARD_RULES) -> Column:
    """True if the ballot has both a channel and a receipt. Never null."""
    return has_receipt() & isnotnull(channel(rules))


def is_outstanding(rules: Rules = STANDARD_RULES) -> Column:
    """True if an ongoing mail voter's ballot has no receipt, regardless of status. Never null."""
    return isnull("ballot_receipt_date") & is_ongoing(rules)


def status_priority(rules: Rules = STANDARD_RULES) -> Column:
    """Rank the status, starting at 1 for the most resolved. Unlisted statuses rank last."""
    priorities = [
        when(has_status(status), priority)
        for priority, status in enumerate(rules.status_order, 1)
    ]
    return coalesce(*priorities, lit(len(priorities) + 1))


def resolution_rank(rules: Rules = STANDARD_RULES) -> Column:
    """Encode the start of `resolution_order` as an integer: by status, then null receipts last.

    A voter's records with the lowest rank have the same `channel` and `is_voted` values as the
    record that deduplication keeps.
    """
    return 2 * status_priority(rules) + (~has_receipt()).cast("int")


def resolution_order(rules: Rules = STANDARD_RULES) -> list[Column]:
    """Return the sort order for deduplicating a voter's records: status, then latest receipt.

    The other columns break ties, so the result never depends on row order or partitioning.
    """
    return [
        status_priority(rules),
        desc_nulls_last("ballot_receipt_date"),
        desc_nulls_last("ongoing"),
        asc_nulls_last("locality_name"),
        asc_nulls_last("precinct_name"),
        asc_nulls_last("ballot_status"),
    ]
