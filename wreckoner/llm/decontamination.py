"""Detect training documents that are contaminated with benchmark items.

Items are indexed with BM25, and every document passage is run as a query. An item is a candidate
if the passage reaches a given fraction of the item's self-score or contains a long exact quote.
Candidates are then verified by n-gram overlap. The index is broadcast in shards of bounded size,
so the corpus is only scanned.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    isnotnull,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.llm.ragged import (
    ranges_to_mask,
    split_ranges,
    from_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
    batch_slices,
    sums,
    to_lists,
)
from wreckoner.llm.tasks import (
    DOC_KEY,
    join_annotations,
    block_udf,
    key_columns,
    select_keyed_texts,
    map_blocks,
    share,
    checkpoint_to_storage,
)
from wreckoner.llm.wand import BlockMaxIndex
from wreckoner.llm.words import sliding_hashes, split_terms, window_starts
from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.sources.scratch import temporary_folder

# Questions and answers are indexed separately, in parts of at most this many words. Passages are
# twice as long and overlap by half, so a leaked part is always fully contained in one passage.
PART_WORDS = 64
BM25_K1, BM25_B = 1.2, 0.75
FULL_SCORE = 1_000_000
SHARD_WORDS = 1_000_000
MAX_MATCHES_PER_BATCH = 1 << 20
LEAK_SCHEMA = pa.schema(
    {
        "_doc": pa.int64(),
        "_version": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage retrieves an item, or part of one, if it reaches the fraction ``min_score`` of its
    BM25 self-score. The overlap of a question or answer is the fraction of its words covered by
    n-grams of length ``gram_words`` that also occur in the retrieved passages. An item has leaked
    if either overlap reaches ``min_overlap`` and at least ``min_words`` words match in total;
    shorter items are never flagged. An exact match of ``quote_words`` consecutive words also counts
    as a leak, regardless of score and overlap.
    """

    min_score: float = 0.4
    gram_words: int = 3
    min_overlap: float = 0.6
    min_words: int = 8
    quote_words: int = 13


def split_answers(benchmark: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split each ``text`` into a question and an answer, using the trailing words as the answer."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    question_length = F.size(words) - floor(F.size(words) * answer_fraction).cast("int")
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``item_ids``, and max score and overlaps."""
    metric_cols = ("score", "question_overlap", "answer_overlap")
    summary = (
        find_leaks(docs, items, rule)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in metric_cols),
        )
    )
    joined = docs.select("doc_id", *key_columns()).join(summary, DOC_KEY, "left")
    return joined.select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array().cast("array<bigint>")).alias("item_ids"),
        *(coalesce(name, lit(0.0)).alias(name) for name in metric_cols),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked benchmark item."""
    leaks = find_leaks(docs, items, rule).select(*DOC_KEY)
    return join_annotations(docs, leaks, "left_anti", may_broadcast=True).select(
        "row.*"
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one ``LEAK_SCHEMA`` row for each row of ``docs`` and each distinct item it contains.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``; any may be null. Case
    and punctuation are ignored. An empty question or answer has overlap 0.
    """
    spark = docs.sparkSession
    schema = from_arrow_schema(LEAK_SCHEMA)
    leaks = [spark.createDataFrame(LEAK_SCHEMA.empty_table(), schema)]
    with temporary_folder(spark) as temp_dir:
        items = checkpoint_to_storage(_tokenize_items(items, rule.min_words), temp_dir)
        qa_fields = _explode_questions_and_answers(items)
        n_parts, n_words = qa_fields.agg(
            F.sum(_part_count()), F.sum(F.size("words"))
        ).first()
        if not n_parts:
            return leaks[0]
        n_shards = math.ceil(n_words / shard_words)
        parts = checkpoint_to_storage(
            _build_bm25_postings(qa_fields, n_parts, n_words), temp_dir
        )
        for shard in range(n_shards):
            in_shard = pmod("item", lit(n_shards)) == shard
            shard_items = items.where(in_shard).toArrow()
            if shard_items.num_rows:
                index = share(
                    spark,
                    _IndexShard(shard_items, parts.where(in_shard).toArrow(), rule),
                )
                shard_leaks = map_blocks(
                    select_keyed_texts(docs), partial(_scan_block, index), schema
                )
                leaks.append(checkpoint_to_storage(shard_leaks))
                index.destroy()
    return reduce(DataFrame.union, leaks)


def _tokenize_items(items: DataFrame, min_words: int) -> DataFrame:
    """Tokenize and deduplicate items, dropping those shorter than ``min_words``.

    ``item`` is a hash key, ``words`` holds the word hashes, and ``asked`` is the question length.
    """

    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        return to_lists(words.hashes().view(np.int64), words.offsets)

    hash_words_udf = block_udf(hash_words, "array<bigint>")
    tokenized = items.select(
        col("item_id").cast("bigint"),
        concat(hash_words_udf("question"), hash_words_udf("answer")).alias("words"),
        F.size(hash_words_udf("question")).alias("asked"),
    )
    return (
        tokenized.distinct()
        .where(F.size("words") >= min_words)
        .withColumn("item", xxhash64("*"))
    )


def _explode_questions_and_answers(items: DataFrame) -> DataFrame:
    """Return one row per non-empty question (``side`` 0) or answer (``side`` 1) of each item."""
    answer = F.slice("words", col("asked") + 1, F.size("words"))
    qa_fields = posexplode(array(F.slice("words", 1, "asked"), answer)).alias(
        "side", "words"
    )
    return items.select("item", qa_fields).where(F.size("words") > 0)


def _part_count() -> Column:
    return ceil(F.size("words") / PART_WORDS)


def _build_bm25_postings(qa_fields: DataFrame, n_parts: int, n_words: int) -> DataFrame:
    """Build each part's ``postings``, with BM25 weights normalized to a total of ``FULL_SCORE``."""
    words = qa_fields.select(
        "item",
        "side",
        (_part_count() / F.size("words")).alias("pace"),
        posexplode("words").alias("at", "term"),
    )
    part = (2 * floor(col("at") * col("pace")) + col("side")).alias("part")
    term_freqs = words.groupBy("item", part, "term").agg(F.count("*").alias("tf"))
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    part_window = Window.partitionBy("item", "part")
    tf = col("tf")
    df = col("df")
    length_ratio = F.sum(tf).over(part_window) * n_parts / n_words
    idf = log1p((n_parts - df + 0.5) / (df + 0.5))
    weight = (
        idf * tf * (BM25_K1 + 1) / (tf + BM25_K1 * (1 - BM25_B + BM25_B * length_ratio))
    )
    impact = ceil(FULL_SCORE * col("weight") / F.sum("weight").over(part_window))
    return (
        join_adaptive_skew(term_freqs, doc_freqs, ["term"])
        .withColumn("weight", weight)
        .withColumn("impact", impact)
        .groupBy("item", "part")
        .agg(collect_list(struct("term", "impact")).alias("postings"))
    )


def _scan_block(index: Broadcast, block: pa.RecordBatch) -> pa.RecordBatch:
    return index.value.leaks(block)


class _NgramOverlapMatcher:
    """Finds texts whose n-grams of length ``size`` cover at least ``min_matched`` item words."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, size: int, min_matched: np.ndarray
    ):
        starts, _ = window_starts(offsets, size)
        hashes = sliding_hashes(words, size)[starts]
        order = np.argsort(hashes)
        self.starts = starts[order]
        self.offsets = run_offsets(hashes[order])
        self.runs = pd.Index(hashes[order][self.offsets[:-1]])
        self.size = size
        self.needed = min_matched
        self.item_of_word = parent_indices(offsets)

    def pairs(
        self, words: np.ndarray, offsets: np.ndarray, section_starts: np.ndarray
    ) -> np.ndarray:
        """Return matching pairs, encoded as ``section * n_items + item``.

        An n-gram is assigned to the section in which it starts.
        """
        ngram_starts, _ = window_starts(offsets, self.size)
        ngram_ids = self.runs.get_indexer(
            sliding_hashes(words, self.size)[ngram_starts]
        )
        section_ids = (
            np.searchsorted(section_starts, ngram_starts[ngram_ids >= 0], "right") - 1
        )
        section_ids, ngram_ids = np.divmod(
            np.unique((section_ids << 32) | ngram_ids[ngram_ids >= 0]), 1 << 32
        )
        sizes = self.offsets[ngram_ids + 1] - self.offsets[ngram_ids]
        bounds = run_offsets(section_ids)
        n_items = len(self.needed)
        matches = [np.zeros(0, np.int64)]
        for batch in batch_slices(sums(sizes, bounds), MAX_MATCHES_PER_BATCH):
            rows = slice(bounds[batch.start], bounds[batch.stop])
            starts = self.starts[
                concat_ranges(self.offsets[ngram_ids[rows]], sizes[rows])
            ]
            positions = np.sort(
                np.repeat(section_ids[rows] << 32, sizes[rows]) | starts
            )
            new_words = np.diff(positions, prepend=-self.size).clip(max=self.size)
            pairs = (positions >> 32) * n_items + self.item_of_word[
                positions.astype(np.uint32)
            ]
            pair_offsets = run_offsets(pairs)
            pairs = pairs[pair_offsets[:-1]]
            matches.append(
                pairs[sums(new_words, pair_offsets) >= self.needed[pairs % n_items]]
            )
        return np.concatenate(matches)


class _IndexShard:
    """A shard of benchmark items and the BM25 index over their parts."""

    def __init__(self, items: pa.Table, parts: pa.Table, rule: LeakRule):
        items = items.sort_by("item")
        words, self.offsets = from_lists(items["words"].combine_chunks())
        self.words = words.to_numpy().view(np.uint64)
        self.asked = items["asked"].to_numpy()
        self.item_ids = items["item_id"].to_pylist()
        self.rule = rule
        self.item_of_part = np.searchsorted(
            items["item"].to_numpy(), parts["item"].to_numpy()
        )
        postings, offsets = from_lists(parts["postings"].combine_chunks())
        terms, impacts = (field.to_numpy() for field in postings.flatten())
        self.index = BlockMaxIndex(terms, parent_indices(offsets), impacts)
        # A question or answer shorter than `gram_words` can match without sharing a full n-gram.
        field_lengths = np.stack([self.asked, np.diff(self.offsets) - self.asked])
        min_matched = rule.min_words - (
            field_lengths * (field_lengths < rule.gram_words)
        ).sum(axis=0)
        self.grams = _NgramOverlapMatcher(
            self.words, self.offsets, rule.gram_words, min_matched
        )
        self.quotes = _NgramOverlapMatcher(
            self.words, self.offsets, rule.quote_words, np.ones_like(min_matched)
        )

    def leaks(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Query the index with a block's passages and verify each document's candidates.

        Short answers can score highly by chance, so documents that share too few n-grams with
        every item to pass verification are skipped. This prefilter does not change the result.
        """
        words = split_terms(block["text"])
        n_items = len(self.item_ids)
        hashes = words.hashes()
        passage_to_doc, starts, ends = split_ranges(
            words.offsets[:-1], words.offsets[1:], PART_WORDS, PART_WORDS
        )
        term_ids = self.index.term_numbers(hashes.view(np.int64))
        in_vocab = np.flatnonzero(term_ids >= 0)
        query_starts = np.searchsorted(in_vocab, starts)
        query_sizes = np.searchsorted(in_vocab, ends) - query_starts

        def retrieve(passages: np.ndarray, min_score: float) -> np.ndarray:
            return self.index.retrieve(
                np.repeat(passages, query_sizes[passages]),
                term_ids[
                    in_vocab[
                        concat_ranges(query_starts[passages], query_sizes[passages])
                    ]
                ],
                max(1, round(min_score * FULL_SCORE)),
            )

        def encode_pairs(section_ids: np.ndarray, parts: np.ndarray) -> np.ndarray:
            return section_ids * n_items + self.item_of_part[parts]

        if self.grams.needed.min() > 0:
            candidates = self.grams.pairs(hashes, words.offsets, words.offsets[:-1])
            query_passages = np.flatnonzero(
                np.isin(passage_to_doc, candidates // n_items)
            )
            hits = retrieve(query_passages, self.rule.min_score)
            hits = hits[
                np.isin(
                    encode_pairs(passage_to_doc[hits[:, 0]], hits[:, 1]), candidates
                )
            ]
        else:
            hits = retrieve(np.arange(len(starts)), self.rule.min_score)
        quotes = self.quotes.pairs(hashes, words.offsets, starts)
        quoted_pairs = set(
            (passage_to_doc[quotes // n_items] * n_items + quotes % n_items).tolist()
        )
        missed_quotes = np.setdiff1d(quotes, encode_pairs(hits[:, 0], hits[:, 1]))
        quote_hits = retrieve(np.unique(missed_quotes // n_items), 0)
        quote_hits = quote_hits[
            np.isin(encode_pairs(quote_hits[:, 0], quote_hits[:, 1]), missed_quotes)
        ]
        passages, parts, scores = np.concatenate([hits, quote_hits]).T
        pairs = encode_pairs(passage_to_doc[passages], parts)
        order = np.argsort(pairs)
        bounds, rows = run_offsets(pairs[order]), []
        for hit_idx in (order[start:end] for start, end in zip(bounds, bounds[1:])):
            doc, item = divmod(pairs[hit_idx[0]], n_items)
            retrieved = passages[hit_idx]
            passage_words = hashes[
                np.unique(
                    concat_ranges(
                        starts[retrieved], ends[retrieved] - starts[retrieved]
                    )
                )
            ]
            if overlaps := self._verify(
                item, passage_words, pairs[hit_idx[0]] in quoted_pairs
            ):
                key = [block[name][doc].as_py() for name in DOC_KEY]
                score = min(1.0, scores[hit_idx].max() / FULL_SCORE)
                rows.append(
                    dict(
                        zip(
                            LEAK_SCHEMA.names,
                            [*key, self.item_ids[item], score, *overlaps],
                        )
                    )
                )
        return pa.RecordBatch.from_pylist(rows, LEAK_SCHEMA)

    def _verify(
        self, item: int, passage_words: np.ndarray, is_quoted: bool
    ) -> list[float] | None:
        """Return the item's question and answer overlaps if it has leaked, otherwise ``None``."""
        words = self.words[self.offsets[item] : self.offsets[item + 1]]
        qa_fields = np.split(words, [self.asked[item]])
        match_counts = [
            self._matched_words(field, passage_words) for field in qa_fields
        ]
        overlaps = [
            count / max(1, len(field)) for count, field in zip(match_counts, qa_fields)
        ]
        is_leak = (
            max(overlaps) >= self.rule.min_overlap
            and sum(match_counts) >= self.rule.min_words
        )
        return overlaps if is_leak or is_quoted else None

    def _matched_words(self, words: np.ndarray, passage_words: np.ndarray) -> int:
        size = min(self.rule.gram_words, len(words))
        match_starts = np.flatnonzero(
            np.isin(sliding_hashes(words, size), sliding_hashes(passage_words, size))
        )
        return int(ranges_to_mask(match_starts, match_starts + size, len(words)).sum())
