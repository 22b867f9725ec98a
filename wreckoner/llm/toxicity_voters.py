"""Cheap, noisy toxicity labeling functions: word lists, regexes and lexicons mined from labels."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, xxhash64

from wreckoner.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sums,
    to_lists,
    to_struct,
)
from wreckoner.llm.tasks import block_udf, map_blocks, share
from wreckoner.llm.words import Spans, split_terms, to_bytes

# Common abusive English words, by category.
WORD_LISTS = {
    "insults": "cretin dumbass idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "despicable disgusting filth pathetic scum scumbag subhuman vermin worthless",
    "profanity": "asshole bastard bitch bullshit fuck fucker fucking shit",
}
PATTERNS = {
    "name_calling": r"(?i)you(?:'re| are) (?:such )?(?:an? )?(?:idiot|fool|joke|disgrace|waste)",
    "threat": r"(?i)(?:kill|hurt|stab|shoot|beat) (?:you|yourself)\b",
    "dismissal": r"(?i)shut up|go to hell|drop dead|nobody likes you",
    "masked_swearing": r"(?i)f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch",
}
# Each word yields a term for itself and one per stem: a byte prefix that matches other inflections.
SHORTEST_STEM, LONGEST_STEM = 4, 8
# An occasional occurrence can be benign, so a repeated term that makes up at least this fraction
# of a text's words yields an additional high-frequency term.
FREQUENT_TERM_SHARE = 0.005
# Terms are stored as hashes. The two lowest bits flag stems and high-frequency terms (HABIT).
STEM, HABIT = 1, 2
MINING_FOLDS = 3
MIN_PRECISION = 0.9
# Each example adds log2(1 + term frequency) to a term's gain, so the threshold is met by three
# examples, or by two that repeat the term.
MIN_COVERAGE_GAIN = 3


@dataclass(frozen=True)
class LabelingFunctions:
    """Named labeling functions. Each fires when a text matches its lexicon or regex."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask of votes for each text, with bits in the order of ``names``."""
        votes = np.zeros(len(texts), np.int64)
        vocabulary = np.concatenate([np.zeros(0, np.int64), *self.lexicons.values()])
        doc_indices, terms, _ = find_terms(texts, vocabulary)
        for bit, lexicon in enumerate(self.lexicons.values()):
            votes[doc_indices[np.isin(terms, lexicon)]] |= 1 << bit
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[
                np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))
            ] |= (1 << bit)
        return pa.array(votes)


def build_lexicon(words: str) -> np.ndarray:
    """Return the whole-word term hashes of ``words``."""
    _, terms, _ = find_terms(pa.array([words]))
    return terms[(terms & (STEM | HABIT)) == 0]


def find_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of text index, term and frequency, restricted to ``vocabulary`` if given."""
    words = split_terms(texts)
    encoded = words.values().dictionary_encode()
    terms, offsets = _words_to_terms(encoded.dictionary)
    if vocabulary is not None:
        selected = np.asarray(pc.is_in(terms, pa.array(vocabulary & ~HABIT)))
        terms = terms[selected]
        offsets = sizes_to_offsets(sums(selected, offsets))
    unique_terms, term_ids = np.unique(terms, return_inverse=True)
    word_ids = encoded.indices.to_numpy()
    counts = np.diff(offsets)[word_ids]
    doc_indices = np.repeat(parent_indices(words.offsets), counts)
    pairs = np.sort(
        (doc_indices << 32) | term_ids[concat_ranges(offsets[word_ids], counts)]
    )
    runs = run_offsets(pairs)
    pairs = pairs[runs[:-1]]
    term_freqs = np.diff(runs)
    n_variants = 1 + (
        term_freqs >= np.maximum(2, FREQUENT_TERM_SHARE * words.counts[pairs >> 32])
    )
    pairs = np.repeat(pairs, n_variants)
    term_freqs = np.repeat(term_freqs, n_variants)
    terms = unique_terms[pairs.astype(np.uint32)] | (
        HABIT * concat_ranges(0, n_variants)
    )
    selected = slice(None) if vocabulary is None else np.isin(terms, vocabulary)
    return pairs[selected] >> 32, terms[selected], term_freqs[selected]


def matching_term_counts(vocabulary: np.ndarray, text: Column | str) -> Column:
    """Count a text's terms from a bounded ``vocabulary``, as (``term``, ``uses``) structs."""
    broadcast_vocabulary = share(SparkSession.active(), vocabulary)

    def count_terms(texts: pa.Array) -> pa.Array:
        doc_indices, terms, term_freqs = find_terms(texts, broadcast_vocabulary.value)
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return to_lists(to_struct(term=terms, uses=term_freqs), offsets)

    return block_udf(count_terms, "array<struct<term: bigint, uses: bigint>>")(text)


def compute_term_rates(examples: DataFrame) -> DataFrame:
    """Compute the document frequency (``count``) and mean ``chance`` (``rate``) per ``term``.

    Terms that occur in only one example are dropped.
    """

    def aggregate_block(block: pa.RecordBatch) -> pa.RecordBatch:
        doc_indices, terms, _ = find_terms(block["text"])
        terms, term_ids, counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        probability_sums = np.bincount(
            term_ids, block["chance"].to_numpy()[doc_indices]
        ).astype(float)
        return pa.record_batch(
            {"term": terms, "count": counts, "chance": probability_sums}
        )

    return (
        map_blocks(
            examples.select("text", "chance"),
            aggregate_block,
            "term bigint, count bigint, chance double",
        )
        .groupBy("term")
        .agg(
            F.sum("count").alias("count"),
            (F.sum("chance") / F.sum("count")).alias("rate"),
        )
        .filter(col("count") > 1)
    )


def mine_lexicons(examples: DataFrame) -> dict[str, np.ndarray]:
    """Mine small lexicons that cover the toxic examples in a bounded set of labelled texts.

    A word lexicon and a stem lexicon are mined from all examples, and again with each fold held
    out, so that the lexicons make different errors.
    """
    precise_terms = compute_term_rates(
        examples.withColumn("chance", col("label"))
    ).filter(col("rate") >= MIN_PRECISION)
    term_counts = matching_term_counts(
        precise_terms.toArrow()["term"].to_numpy(), "text"
    )
    toxic_matches = examples.filter(col("label") == 1).select(
        xxhash64("text"), inline(term_counts)
    )
    text_hashes, terms, term_freqs = (
        column.to_numpy() for column in toxic_matches.toArrow().columns
    )
    lexicons = {}
    for is_stem, kind in enumerate(["words", "stems"]):
        for held_out_fold in range(MINING_FOLDS + 1):
            mask = ((terms & STEM) == is_stem) & (
                text_hashes % MINING_FOLDS != held_out_fold
            )
            lexicons[f"mined_{kind}_{held_out_fold}"] = _greedy_set_cover(
                terms[mask], text_hashes[mask], term_freqs[mask]
            )
    return lexicons


def _greedy_set_cover(
    terms: np.ndarray, example_ids: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Repeatedly select the term with the highest gain over the uncovered examples.

    This skips terms that only co-occur with an already selected term.
    """
    candidates, term_ids = np.unique(terms, return_inverse=True)
    selected = []
    while len(term_ids):
        gains = np.bincount(term_ids, np.log2(1 + term_freqs)).round(6) * (
            np.bincount(term_ids) > 1
        )
        if gains.max() < MIN_COVERAGE_GAIN:
            break
        selected.append(gains.argmax())
        uncovered = ~np.isin(example_ids, example_ids[term_ids == selected[-1]])
        term_ids = term_ids[uncovered]
        example_ids = example_ids[uncovered]
        term_freqs = term_freqs[uncovered]
    return candidates[np.array(selected, np.int64)]


def _words_to_terms(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's whole-word term followed by its stem terms, and the per-word offsets."""
    data, bounds = to_bytes(words)
    counts = (
        1
        + np.clip(np.diff(bounds), SHORTEST_STEM - 1, LONGEST_STEM)
        - (SHORTEST_STEM - 1)
    )
    offsets = sizes_to_offsets(counts)
    positions = concat_ranges(0, counts)
    starts = np.repeat(bounds[:-1], counts)
    ends = np.where(
        positions > 0,
        starts + SHORTEST_STEM - 1 + positions,
        np.repeat(bounds[1:], counts),
    )
    hashes = Spans(data, starts, ends, offsets).hashes().view(np.int64)
    return (hashes << 2) | (STEM * (positions > 0)), offsets
