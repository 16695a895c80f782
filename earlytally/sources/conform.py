"""Schema validation and type coercion for input tables from any source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from earlytally.schemas import DATE, DOUBLE, LONG, TIMESTAMP_NTZ, TEXT

# A plain cast would parse '2026-03' as March 1 and '0310' as a year.
_FULL_DATE_PATTERN = r"\A\s*\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?\s*\z"


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def conform(
    df: DataFrame, schema: StructType, table_name: str, *, strict: bool = False
) -> DataFrame:
    """Select the columns in `schema`, matched case-insensitively, in their declared types.

    Lossless casts are applied unless `strict` is set. A malformed date string fails the job,
    because a null date would be mistaken for an outstanding ballot.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")

    casts = {}
    for field in schema:
        source_type = source_types[field.name]
        if source_type == field.dataType:
            continue
        casts[field.name] = (
            None if strict else _lossless_cast(field, source_type, table_name)
        )
        if casts[field.name] is None:
            expected = field.dataType.simpleString()
            raise SchemaError(
                f"{table_name}.{field.name} is {source_type.simpleString()}, not {expected}"
            )
    if df.columns != schema.names:
        df = df.select(*schema.names)
    return df.withColumns(casts) if casts else df


def _lossless_cast(
    field: StructField, source_type: DataType, table_name: str
) -> Column | None:
    """Return a lossless cast to the field's declared type, or None if there is no such cast."""
    column = col(field.name)
    target_type = field.dataType
    if field.name == "ongoing" and isinstance(source_type, BooleanType):
        return when(column, "True").when(~column, "False")
    if target_type in (DATE, TIMESTAMP_NTZ) and isinstance(source_type, StringType):
        parse_error = raise_error(
            concat(lit(f"malformed {table_name}.{field.name}: "), column)
        )
        parsed = when(column.rlike(_FULL_DATE_PATTERN), column.try_cast(target_type))
        return when(column.isNotNull(), coalesce(parsed, parse_error))

    is_integral_decimal = (
        isinstance(source_type, DecimalType) and source_type.scale == 0
    )
    is_lossless = {
        TEXT: isinstance(source_type, StringType),
        LONG: isinstance(source_type, IntegralType) or is_integral_decimal,
        DOUBLE: isinstance(source_type, NumericType),
        DATE: False,
        TIMESTAMP_NTZ: source_type in (DATE, TimestampType()),
    }
    return (
        column.cast(target_type)
        if is_lossless[target_type] or isinstance(source_type, NullType)
        else None
    )
