"""Strict string parsing. Invalid values become null instead of failing the job.

These functions take and return SQL expressions, so DataFrames and catalog views share the same rules.
"""

from enum import StrEnum

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
FRACTIONAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"
NUMBER_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
REVIEW_SCORE_PATTERN = r"\A\s*+\+?0*+([1-5])\s*+\z"


class Forms(StrEnum):
    """Value formats accepted during a load."""

    STRICT = "strict"  # plain decimal numbers and timestamps with second precision
    LANDED = "landed"  # also accepts fractional seconds
    EXPORTED = "exported"  # typed table exports: anything Spark can cast; a quoted `""` stays an empty string


def parse_timestamp_sql(expr: str, pattern: str = TIMESTAMP_PATTERN) -> str:
    """Return SQL that parses a valid timestamp matching `pattern` (`yyyy-MM-dd HH:mm:ss` by default)."""
    return f"CASE WHEN {expr} RLIKE r'{pattern}' THEN try_cast({expr} AS TIMESTAMP_NTZ) END"


def parse_review_score_sql(expr: str) -> str:
    """Return SQL that parses an integer review score from 1 to 5."""
    return f"try_cast(regexp_extract({expr}, r'{REVIEW_SCORE_PATTERN}', 1) AS INT)"


def parse_decimal_sql(expr: str, data_type: DecimalType) -> str:
    """Return SQL that parses a decimal with optional sign, point and exponent, rounding half away from zero."""
    # Check the magnitude as a double first to avoid exact arithmetic on exponents like 1e-999999999.
    magnitude = f"abs(try_cast({expr} AS DOUBLE))"
    return f"""CASE
        WHEN NOT {expr} RLIKE r'{NUMBER_PATTERN}' THEN NULL
        WHEN {magnitude} < 1e-{data_type.scale + 1} THEN CAST(0 AS {data_type.simpleString()})
        WHEN {magnitude} < 1e{data_type.precision} THEN try_cast({expr} AS {data_type.simpleString()})
    END"""


def parse_field_sql(
    expr: str, data_type: DataType, formats: Forms = Forms.STRICT
) -> str:
    """Return SQL that parses a field as `data_type`. Strings are unchanged; other fields are trimmed first."""
    trimmed = f"trim({expr})"
    cast = f"try_cast({trimmed} AS {data_type.simpleString()})"
    match data_type:
        case StringType():
            return expr
        case _ if formats == Forms.EXPORTED:
            return cast
        case IntegralType():
            return f"CASE WHEN {trimmed} RLIKE r'{INTEGER_PATTERN}' THEN {cast} END"
        case DoubleType():
            return f"CASE WHEN {trimmed} RLIKE r'{NUMBER_PATTERN}' THEN {cast} END"
        case DecimalType():
            return parse_decimal_sql(trimmed, data_type)
        case TimestampNTZType():
            return parse_timestamp_sql(
                trimmed,
                (
                    TIMESTAMP_PATTERN
                    if formats == Forms.STRICT
                    else FRACTIONAL_TIMESTAMP_PATTERN
                ),
            )
        case _:
            return cast
