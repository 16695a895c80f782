"""Column expressions for parsing one line of a CSV export of the ballot list.

Spark's CSV reader silently repairs malformed quoting. These expressions reject such a line, so
that it can be quarantined instead of being loaded with incorrect values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# A quoted, unquoted or empty field. Possessive quantifiers keep matching linear-time on any line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_RECEIPT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def strip_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    bom_length = line.startswith("\ufeff").cast("int")
    cr_length = line.endswith("\r").cast("int")
    return substring(line, bom_length + 1, length(line) - bom_length - cr_length)


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into still-quoted fields; null unless it is exactly `num_fields` valid fields."""
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(is_well_formed, fields)


def field_value(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty values become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_receipt_time(text: Column) -> Column:
    """Parse yyyy-MM-dd or yyyy-MM-dd HH:mm:ss into a timestamp, or null if invalid."""
    return when(text.rlike(_RECEIPT_PATTERN), text.try_cast("timestamp_ntz"))


def normalize_ongoing_flag(text: Column) -> Column:
    """Normalize common boolean spellings to 'True' or 'False', leaving other values unchanged."""
    return (
        when(text.rlike(r"(?i)\A(?:true|1)\z"), "True")
        .when(text.rlike(r"(?i)\A(?:false|0)\z"), "False")
        .otherwise(text)
    )
