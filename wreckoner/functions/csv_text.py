"""Parse CSV text stored in a column, where the schema may differ from row to row.

Lines end in LF or CRLF and fields are comma-delimited. A field may be double-quoted, with embedded
quotes escaped by a backslash. Multiline fields are not supported. Spark's ``from_csv`` is
unsuitable here: it requires a fixed schema and does not report the number of fields in a line.

Higher-order functions are avoided because Spark interprets them instead of using codegen.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Possessive quantifiers allow input of any length to be matched without backtracking.
_QUOTED_TEXT = r'(?:[^"\\]++|\\"?)*+'
_OPENING_QUOTE = rf'"(?={_QUOTED_TEXT}"(?:,|\z))'
_FIELD_AFTER_COMMA = rf',(?:{_OPENING_QUOTE})?+((?<="){_QUOTED_TEXT}|[^,]*+)'
_THROUGH_FIRST_NON_BLANK_LINE = r"\A(?: *+\r?\n)*+[^\n]*+\n?"


def split_lines(text: Column | str) -> Column:
    """Split text into lines, removing the line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def leading_lines(text: Column | str) -> Column:
    """Return the leading blank lines followed by the first non-blank line, if any."""
    prefix = regexp_extract(text, _THROUGH_FIRST_NON_BLANK_LINE, 0)
    return split_lines(regexp_replace(prefix, r"\r?\n\z", ""))


def is_non_blank(line: Column) -> Column:
    """True if the line contains any character other than a space."""
    return trim(line) != ""


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Malformed quotes are kept as literal text."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    unescaped = replace(array_join(fields, "\n"), lit('\\"'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))


def field_at(fields: Column | str, index: Column | str) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))
