"""Quality filters with adaptive thresholds per language and source.

Text statistics vary across languages and sites: long words are normal in one, symbols in another.
Each metric therefore gets a quantile sketch per language and source, and a document fails a rule
when it is an outlier within its own group. This avoids dropping a fixed fraction of a clean group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wreckoner.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from wreckoner.llm.ragged import ranges_to_mask, parent_indices, sums, to_struct
from wreckoner.llm.tasks import block_udf, checkpoint_to_storage
from wreckoner.llm.words import (
    GOLDEN_GAMMA,
    Spans,
    in_categories,
    is_space,
    sliding_hashes,
    split_words,
    to_terminated_bytes,
    window_starts,
)
from wreckoner.operators.joins import join_adaptive_skew

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)
QUANTILE_LEVELS = {"lower": 0.15, "median": 0.5, "upper": 0.85}


@dataclass(frozen=True)
class QualityRule:
    """A metric, defined as a ratio of two ``COUNT_COLUMNS``, and the tails to check for outliers.

    ``min_spread`` is a floor on the distance between the median and the lower or upper quantile. It
    prevents a low-variance group from rejecting every small deviation.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    too_low: bool = False
    too_high: bool = True

    @property
    def measure(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, too_low=True),
    QualityRule("symbol_share", "n_symbols", "word_chars", 0.01),
    QualityRule("capital_share", "n_capitals", "n_letters", 0.05),
    QualityRule(
        "letter_share", "n_letters", "word_chars", 0.05, too_low=True, too_high=False
    ),
    QualityRule("dup_line_share", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeat_share", "n_repeat_words", "n_words", 0.05),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    tolerance: float = 4.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``.

    ``base_failed`` marks documents with too few words or too much repetition. They are never kept
    and do not contribute to the thresholds. Any other document fails a rule if its metric lies
    beyond its group's lower or upper quantile by more than ``tolerance`` times the distance from
    the median to that quantile. Documents are grouped by ``lang`` and ``source``, with null as a
    distinct value. Groups with fewer than ``min_group_size`` documents fall back to language-level
    thresholds, and languages below that size fall back to corpus-level thresholds.
    """
    stats = checkpoint_to_storage(compute_text_stats(docs))
    metrics = stats.filter(~col("base_failed")).unpivot(
        ["language", "group"],
        [rule.measure.alias(rule.name) for rule in rules],
        "rule",
        "value",
    )
    sketches = checkpoint_to_storage(
        build_sketches(metrics, ["language", "group", "rule"], "value")
    )
    thresholds = checkpoint_to_storage(
        _compute_thresholds(sketches, rules, tolerance, min_group_size)
    )
    violations = [
        when(
            ~rule.measure.between(
                *(col("limits")[rule.name][bound] for bound in ("low", "high"))
            ),
            rule.name,
        )
        for rule in rules
    ]
    failed_rules = array_compact(array(*violations))
    return join_adaptive_skew(
        stats, thresholds, ["group"], "left", may_broadcast=True
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, hashed ``language`` and ``group`` keys, text counts and ``base_failed``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    the words covered by a ``REPEAT_WINDOW``-word window that occurs more than once in the text.
    """
    count_udf = block_udf(
        _count_text_features, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    language_hash = xxhash64("lang", isnull("lang"))
    stats = docs.select(
        "doc_id",
        language_hash.alias("language"),
        xxhash64(language_hash, "source").alias("group"),
        count_udf("text").alias("counts"),
    ).select("doc_id", "language", "group", "counts.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def _compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule],
    tolerance: float,
    min_group_size: int,
) -> DataFrame:
    """Return a ``limits`` map per ``group``, from rule name to ``low`` and ``high`` bounds."""

    def compute_bounds(keys: list[str], output_col: str, min_count: int) -> DataFrame:
        quantiles = estimate_quantiles(
            merge_sketches(sketches, [*keys, "rule"]), [*keys, "rule"], QUANTILE_LEVELS
        )
        bounds = coalesce(
            *(when(col("rule") == r.name, _outlier_bounds(r, tolerance)) for r in rules)
        )
        return quantiles.select(
            *keys, "rule", when(col("count") >= min_count, bounds).alias(output_col)
        )

    group_bounds = compute_bounds(["language", "group"], "of_group", min_group_size)
    language_bounds = compute_bounds(["language"], "of_language", min_group_size)
    limits_entry = struct("rule", coalesce("of_group", "of_language", "of_corpus"))
    return (
        join_adaptive_skew(
            group_bounds, language_bounds, ["language", "rule"], may_broadcast=True
        )
        .join(broadcast(compute_bounds([], "of_corpus", 0)), "rule")
        .groupBy("group")
        .agg(map_from_entries(collect_list(limits_entry)).alias("limits"))
    )


def _outlier_bounds(rule: QualityRule, tolerance: float) -> Column:
    def margin(quantile_col: str) -> Column:
        return tolerance * greatest(
            F.abs(col(quantile_col) - col("median")), lit(rule.min_spread)
        )

    low = col("lower") - margin("lower") if rule.too_low else lit(-np.inf)
    high = col("upper") + margin("upper") if rule.too_high else lit(np.inf)
    return struct(low.alias("low"), high.alias("high"))


def _count_text_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, offsets = to_terminated_bytes(texts)
    is_char_start = (data & 0xC0) != 0x80

    line_ends = np.flatnonzero(data == ord("\n"))
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, line_starts) < np.searchsorted(
        words.starts, line_ends
    )
    line_starts = line_starts[has_word]
    line_ends = line_ends[has_word]
    lines = Spans(data, line_starts, line_ends, np.searchsorted(line_starts, offsets))
    _, duplicate_lines = _find_duplicate_pairs(lines.hashes(), lines.offsets)

    windows, window_offsets = window_starts(words.offsets, REPEAT_WINDOW)
    hashes = sliding_hashes(words.hashes(), REPEAT_WINDOW)[windows]
    repeat_starts = windows[
        np.concatenate(_find_duplicate_pairs(hashes, window_offsets))
    ]

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.count_nonzero(mask[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        )

    return to_struct(
        n_words=words.counts,
        word_chars=count_bytes(is_char_start & ~is_space(data)),
        n_symbols=count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=np.bincount(
            parent_indices(lines.offsets)[duplicate_lines], minlength=len(texts)
        ),
        n_repeat_words=sums(
            ranges_to_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
            ),
            words.offsets,
        ),
        n_lines=lines.counts,
        n_letters=count_bytes(is_char_start & in_categories(data, ("L", "M"))),
        n_capitals=count_bytes(is_char_start & in_categories(data, ("Lu",))),
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of equal hashes within each list. ``n`` copies yield ``n - 1`` pairs."""
    keys = hashes + parent_indices(offsets).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]
