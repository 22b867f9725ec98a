"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

The corpus is matched against itself. It is partitioned into shards, a suffix automaton is built for
each shard, and text is streamed through the automata to compute matching statistics.

Streaming all documents through all shards would take quadratic time, so sharding is content-based.
A window's *anchor* is its minimizer: the shorter n-gram within it that has the smallest hash.
Consecutive windows sharing an anchor form a *passage*. All occurrences of a window have the same
anchor and therefore the same shard, and anchors that occur only once can be skipped. Automata for
the most duplicated passages are broadcast, up to a size limit, and scan whole documents. The rest
stay on the executors that build them and scan only their candidate passages. Hashes are used only
for routing: every removal is decided by an automaton matching the actual words.
"""

import math
import pickle
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wreckoner.llm.ragged import (
    ranges_to_mask,
    from_lists,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    sums,
    to_lists,
    to_struct,
    true_runs_within,
)
from wreckoner.llm.suffix_automaton import SuffixAutomaton
from wreckoner.llm.tasks import (
    DOC_KEY,
    join_annotations,
    block_udf,
    join_texts,
    select_keyed_texts,
    map_blocks,
    share,
    checkpoint_to_storage,
)
from wreckoner.llm.words import Spans, sliding_hashes, split_words, window_starts
from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.sources.scratch import temporary_folder

SHARD_WORDS = 80_000
BROADCAST_SHARDS = 2
# Anchors with more distinct passages than this are split: each window becomes its own anchor.
HOT_ANCHOR_THRESHOLD = 300
PASSAGE_KEY = ["anchor", "passage"]
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = SHARD_WORDS,
    broadcast_shards: int = BROADCAST_SHARDS,
    crowded_passages: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document or in duplicate rows. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the maximal removed ``spans`` as half-open ranges of zero-based word
    indices, and the remaining ``text`` with its original whitespace. The other arguments only tune
    how the work is distributed and never affect the result.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        occurrences = _find_candidate_passages(
            docs, min_words, crowded_passages, temp_dir
        )
        passages = checkpoint_to_storage(
            occurrences.groupBy(*PASSAGE_KEY, "crowded", "size", "text")
            .agg(count("*").alias("copies"))
            .filter(~col("crowded") | (col("copies") > 1)),
            temp_dir,
        )
        passages = _assign_shards(
            passages, min_words, shard_words, broadcast_shards, temp_dir
        )
        automata = share(
            docs.sparkSession, _collect_automata(passages.filter(col("shard") < 0))
        )
        matches = (
            passages.filter(col("shard") >= 0)
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _match_shard_passages(shard, min_words),
                "anchor bigint, passage bigint, first int, last int",
            )
        )
        start, end = (col("start") + col(bound) for bound in ("first", "last"))
        spans = checkpoint_to_storage(
            join_adaptive_skew(
                occurrences.select(*DOC_KEY, *PASSAGE_KEY, "start"),
                matches,
                PASSAGE_KEY,
            )
            .groupBy(*DOC_KEY)
            .agg(
                collect_set(struct(start.alias("start"), end.alias("end"))).alias(
                    "spans"
                )
            )
        )
    remove_spans_udf = block_udf(
        lambda texts, matched_spans: _remove_spans(
            texts, matched_spans, automata.value, min_words
        ),
        f"n_words bigint, n_removed bigint, spans {SPANS_SCHEMA}, text string",
    )
    annotated = join_annotations(docs.select("doc_id", "text"), spans)
    return annotated.withColumn("cut", remove_spans_udf("row.text", "spans")).select(
        "row.doc_id", "cut.*"
    )


def _find_candidate_passages(
    docs: DataFrame, min_words: int, crowded_passages: int, temp_dir: str
) -> DataFrame:
    """Return every passage occurrence whose anchor appears more than once, with its ``text``."""
    with temporary_folder(docs.sparkSession) as locations_dir:
        locations = checkpoint_to_storage(
            map_blocks(
                select_keyed_texts(docs),
                partial(_locate_passages, min_words=min_words),
                "_doc bigint, _version int, anchor bigint, variant int, start int, size int",
            ),
            locations_dir,
        )
        is_hot = count_distinct("variant") > crowded_passages
        anchor_stats = locations.groupBy("anchor").agg(
            count("*").alias("count"), is_hot.alias("crowded")
        )
        candidates = checkpoint_to_storage(
            join_adaptive_skew(
                locations, anchor_stats.filter(col("count") > 1), ["anchor"]
            )
            .groupBy(*DOC_KEY)
            .agg(
                collect_set(struct("anchor", "start", "size", "crowded")).alias(
                    "wanted"
                )
            ),
            temp_dir,
        )
    passages = map_blocks(
        join_texts(docs, candidates),
        partial(_read_passages, min_words=min_words),
        "_doc bigint, _version int, anchor bigint, crowded boolean, "
        "start int, size int, text string",
    )
    anchor = when(col("crowded"), xxhash64(lit(1), "text")).otherwise(col("anchor"))
    return checkpoint_to_storage(
        passages.withColumns({"anchor": anchor, "passage": xxhash64("text")}), temp_dir
    )


def _assign_shards(
    passages: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_shards: int,
    temp_dir: str,
) -> DataFrame:
    """Assign a ``shard`` per anchor. The most duplicated go to broadcast shards (negative ids)."""
    max_broadcast_words = broadcast_shards * shard_words
    anchors = passages.groupBy("anchor").agg(
        F.sum("size").alias("words"), avg("copies").alias("use")
    )
    by_copies_desc = [desc("use"), "anchor"]
    cumulative_words = F.sum("words").over(Window.orderBy(*by_copies_desc))
    top_anchors = (
        anchors.orderBy(*by_copies_desc)
        .limit(max_broadcast_words // min_words)
        .select("anchor", (-ceil(cumulative_words / shard_words)).alias("shard"))
        .filter(col("shard") >= -broadcast_shards)
    )
    n_shards = math.ceil((passages.agg(F.sum("size")).first()[0] or 1) / shard_words)
    return passages.join(
        broadcast(checkpoint_to_storage(top_anchors, temp_dir)), "anchor", "left"
    ).withColumn("shard", coalesce("shard", pmod(xxhash64("anchor"), lit(n_shards))))


def _collect_automata(shards: DataFrame) -> list[SuffixAutomaton]:
    def build_and_serialize(shard: pa.Table) -> pa.Table:
        return pa.table({"automaton": [cloudpickle.dumps(_build_automaton(shard))]})

    serialized = shards.groupBy("shard").applyInArrow(
        build_and_serialize, "automaton binary"
    )
    return [pickle.loads(row.automaton) for row in serialized.collect()]


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(shard["text"].combine_chunks(), shard["copies"].to_numpy())


def _match_shard_passages(shard: pa.Table, min_words: int) -> pa.Table:
    words = split_words(shard["text"].combine_chunks())
    rows, starts, ends = _maximal_spans(
        _build_automaton(shard).repeated_words(words, min_words), words
    )
    return pa.table(
        {
            **{name: shard[name].take(rows) for name in PASSAGE_KEY},
            "first": starts,
            "last": ends,
        }
    )


def _maximal_spans(
    mask: np.ndarray, words: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and text-relative start and end of each run of masked words."""
    starts, ends = true_runs_within(mask, words.offsets)
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    return rows, *(
        (bounds - words.offsets[rows]).astype(np.int32) for bounds in (starts, ends)
    )


def _locate_passages(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return each passage's anchor, position and ``variant``, a short hash of its content."""
    words = split_words(block["text"])
    anchor_words = max(1, 2 * min_words // 5)
    ngram_hashes = sliding_hashes(words.hashes(), anchor_words)
    # Pack the position into the low bits so that ties for a window's minimum go to the leftmost.
    minimizers = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    windows, offsets = window_starts(words.offsets, min_words)
    anchor_positions = minimizers[windows].astype(np.uint32)
    runs = run_offsets(anchor_positions)
    doc_indices = np.searchsorted(offsets, runs[:-1], "right") - 1
    starts = windows[runs[:-1]]
    sizes = np.diff(runs) + min_words - 1
    prefix_sums = np.concatenate([[0], np.cumsum(ngram_hashes.view(np.int64))])
    variants = prefix_sums[starts + sizes - anchor_words + 1] - prefix_sums[starts]
    return pa.record_batch(
        {
            **{name: block[name].take(doc_indices) for name in DOC_KEY},
            "anchor": ngram_hashes[anchor_positions[runs[:-1]]].view(np.int64),
            "variant": variants.astype(np.int32),
            "start": (starts - words.offsets[doc_indices]).astype(np.int32),
            "size": sizes.astype(np.int32),
        }
    )


def _read_passages(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Extract candidate passages as space-joined words, with one row per window for hot anchors."""
    words = split_words(block["text"])
    candidates, offsets = from_lists(block["wanted"])
    anchors, starts, sizes, is_hot = (
        np.asarray(field) for field in candidates.flatten()
    )
    output_offsets = sizes_to_offsets(np.where(is_hot, sizes - min_words + 1, 1))
    passage_indices = parent_indices(output_offsets)
    doc_indices = parent_indices(offsets)[passage_indices]
    starts = (
        starts[passage_indices]
        + np.arange(len(passage_indices))
        - output_offsets[passage_indices]
    ).astype(np.int32)
    sizes = np.where(is_hot, min_words, sizes)[passage_indices]
    joined_text = pc.binary_join(
        to_lists(words.values(), words.offsets[[0, -1]]), b" "
    )[0].as_py()
    first_words = words.offsets[doc_indices] + starts
    byte_offsets = sizes_to_offsets(words.sizes + 1)
    bounds = zip(
        byte_offsets[first_words].tolist(),
        (byte_offsets[first_words + sizes] - 1).tolist(),
    )
    return pa.record_batch(
        {
            **{name: block[name].take(doc_indices) for name in DOC_KEY},
            "anchor": anchors[passage_indices],
            "crowded": is_hot[passage_indices],
            "start": starts,
            "size": sizes,
            "text": pa.array(
                [joined_text[start:end] for start, end in bounds], pa.string()
            ),
        }
    )


def _remove_spans(
    texts: pa.Array,
    matched_spans: pa.Array,
    automata: list[SuffixAutomaton],
    min_words: int,
) -> pa.Array:
    """Remove both ``matched_spans`` and any spans matched by the broadcast automata."""
    words = split_words(texts)
    spans, offsets = from_lists(matched_spans)
    doc_starts = words.offsets[parent_indices(offsets)]
    is_removed = ranges_to_mask(
        *(doc_starts + bound.to_numpy() for bound in spans.flatten()), len(words.starts)
    )
    for automaton in automata:
        is_removed |= automaton.repeated_words(words, min_words)
    rows, starts, ends = _maximal_spans(is_removed, words)
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    # Keep the segments of each text before, between and after its removed spans.
    text_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    segment_starts = np.concatenate(
        [text_offsets[:-1], words.ends[words.offsets[rows] + ends - 1]]
    )
    segment_ends = np.concatenate(
        [text_offsets[1:] - 1, words.starts[words.offsets[rows] + starts]]
    )
    segment_offsets = span_offsets + np.arange(len(texts) + 1)
    segments = Spans(
        words.data, np.sort(segment_starts), np.sort(segment_ends), segment_offsets
    )
    return to_struct(
        n_words=words.counts,
        n_removed=sums(is_removed, words.offsets),
        spans=to_lists(to_struct(start=starts, end=ends), span_offsets),
        text=pc.binary_join(to_lists(segments.values(), segments.offsets), b"").cast(
            pa.string()
        ),
    )
