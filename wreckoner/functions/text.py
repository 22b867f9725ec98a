"""Normalise free text and parse typed values from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, trim, upper, when

INTEGER_TYPES = ("int", "bigint")

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalised(text: Column | str) -> Column:
    """Trim the text, collapse repeated spaces and convert it to uppercase."""
    text = trim(text)
    return upper(
        when(text.contains("  "), regexp_replace(text, " +", " ")).otherwise(text)
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer, allowing an optional sign and surrounding spaces.

    Return null if the text is malformed or the value overflows ``data_type``.
    """
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def is_unreadable_integer(text: Column, data_type: str) -> Column:
    """True if a non-null value cannot be parsed as an integer. Never returns null."""
    return text.isNotNull() & parse_integer(text, data_type).isNull()


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if invalid."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
