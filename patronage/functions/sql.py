"""Quoting and escaping for SQL identifiers and literals."""

from pyspark.sql.types import DataType

# Spark expands `${...}` anywhere in SQL text, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quote_identifier(name: str) -> str:
    """Quote a single identifier part, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def typed_literal(text: str | None, data_type: DataType) -> str:
    """Build a typed SQL literal from Spark's string form, avoiding the time zone shifts of Python datetimes."""
    return f"CAST({'NULL' if text is None else quote_text(text)} AS {data_type.simpleString()})"
