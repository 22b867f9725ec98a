"""Find strings at edit distance 1 without pairwise comparison.

Distinct, non-empty strings are expanded into patterns: a ``gap`` position and the ``rest`` of the
string. Two strings share a pattern if and only if they are one edit apart. A pattern therefore
matches at most (alphabet size + 1) strings, so grouping by it is never skewed.

Most strings have no match, so their positions are first split into a few segments. A segment is
expanded only if another string is identical outside it. This prefilter compares hashes, so it can
produce false positives but no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    least,
    left,
    lit,
    posexplode,
    right,
    sequence,
    sqrt,
    substring,
    xxhash64,
)

from wreckoner.operators.key_filter import prefiltered_semi_join


def one_edit_patterns(df: DataFrame, column: str) -> DataFrame:
    """Generate patterns for one substitution, insertion or deletion in strings of any length.

    A string matches a pattern if it equals ``rest`` with at most one character inserted at ``gap``.
    It is split into about sqrt(length) segments, since generating all patterns has quadratic cost.
    """
    text = col(column)
    width = col("_width")
    start = col("_start")
    segment_length = ceil(sqrt(width)).cast("int")
    end = least(start + segment_length, width)
    segments_df = (
        df.withColumn("_width", explode(array(F.length(text), F.length(text) + 1)))
        .withColumn("_start", explode(sequence(lit(0), width - 1, segment_length)))
        .withColumn(
            "_outside", xxhash64(width, left(text, start), right(text, width - end))
        )
    )
    patterns_df = _expand_shared_parts(
        segments_df, text, width, sequence(start + 1, end)
    )
    return patterns_df.select(*df.columns, "gap", "rest")


def one_replacement_patterns(df: DataFrame, column: str, length: int) -> DataFrame:
    """Generate patterns for one substitution in codes with a fixed ``length`` of at least two.

    The two segments are the odd and the even positions. Either one distinguishes most codes, even
    those with a common prefix.
    """
    code, width = col(column), lit(length)
    chars = [substring(code, position + 1, 1) for position in range(length)]
    outside_hashes = array(
        xxhash64(lit(0), *chars[1::2]), xxhash64(lit(1), *chars[::2])
    )
    segments_df = df.select("*", posexplode(outside_hashes).alias("_start", "_outside"))
    patterns_df = _expand_shared_parts(
        segments_df, code, width, sequence(col("_start") + 1, width, lit(2))
    )
    return patterns_df.select(*df.columns, "gap", "rest")


def _expand_shared_parts(
    segments_df: DataFrame, text: Column, width: Column, positions: Column
) -> DataFrame:
    """Explode segments with a duplicate ``_outside`` hash into one pattern per position."""
    shared_hashes_df = segments_df.groupBy("_outside").count().filter(col("count") > 1)
    gap = col("gap")
    return (
        prefiltered_semi_join(segments_df, shared_hashes_df, ["_outside"])
        .withColumn("gap", explode(positions))
        .withColumn("rest", concat(left(text, gap - 1), right(text, width - gap)))
    )
