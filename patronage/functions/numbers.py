"""Numeric helpers that handle nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
