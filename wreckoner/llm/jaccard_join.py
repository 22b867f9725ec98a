"""Group documents into connected components by the Jaccard similarity of their word shingles.

The similarity join is exact. Similar sets have about the same size and share one of their rarest
shingles, so length and prefix filtering assign them to the same cell. Within a cell, an R-tree of
count vectors bounds the overlaps, and the remaining candidate pairs are verified on the full sets.
Only edges that merge two components are kept, so the edge count is linear in the size of a
near-duplicate cluster.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    nullif,
    struct,
    substring,
    xxhash64,
)

from wreckoner.llm.cells import (
    MEMBER_MASK,
    TileSearch,
    split_into_blocks,
    find_candidate_cells,
    search_tiles,
    build_cross_block_tiles,
    build_intra_block_tiles,
    replicate_pivots,
)
from wreckoner.llm.count_tree import (
    CountTree,
    build_count_vectors,
    fold_to_common_dimension,
    is_similar,
)
from wreckoner.llm.ragged import (
    sizes_to_offsets,
    concat_ranges,
    sums,
    to_lists,
    to_struct,
)
from wreckoner.llm.tasks import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_annotations,
    block_udf,
    join_texts,
    key_columns,
    share,
    checkpoint_to_storage,
    aggregate_arrays,
)
from wreckoner.llm.words import GOLDEN_GAMMA, mix64, split_words
from wreckoner.operators.components import with_component
from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.sources.scratch import temporary_folder

# Together, these columns form a 120-bit hash of a text.
TEXT_KEY = ["member", "check"]
# Shingle token layout, from the most significant bit: frequency level, shortness, hash.
SHORTNESS_BITS, HASH_BITS = 6, 54
FREQUENCY_BUCKETS = 1 << 21
SIGN_BIT = -(2**63)
# Coarse count vectors are shuffled to prefilter cells. Fine ones are built during verification.
COARSE_TOKENS_PER_GROUP = 4
FINE_TOKENS_PER_GROUP = 1
# Fixed overhead added to each text's word count, so block weight also caps the texts per block.
TEXT_WEIGHT = 200
BLOCK_WEIGHT = 400_000


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id`` (smallest connected id).

    Texts are split on ASCII whitespace and ASCII-lowercased. A document's set holds its distinct
    shingles of ``shingle_words`` words, or one shingle of all its words if it has fewer. Two
    documents share an edge if their Jaccard similarity is at least ``threshold``. Documents without
    words have no edges. ``component_id`` is null if every id in the component is null.
    """
    component = nullif(_decode_doc_id("leader"), lit(NULL_ID_SENTINEL)).alias(
        "component_id"
    )
    representatives = _find_representatives(
        docs, shingle_words, threshold, block_weight
    )
    return representatives.select("doc_id", "n_shingles", component)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each component of :func:`jaccard_components`."""
    representatives = _find_representatives(
        docs, shingle_words, threshold, BLOCK_WEIGHT
    )
    duplicates = representatives.filter(_encode_node_id() != col("leader")).select(
        *DOC_KEY
    )
    return (
        join_annotations(docs, duplicates, "left_anti")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, threshold: float, block_weight: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``doc_id``, ``n_shingles`` and representative (``leader``)."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with temporary_folder(docs.sparkSession) as folder:
        fingerprints = checkpoint_to_storage(
            _fingerprint_docs(docs, shingle_words, exact_threshold), folder
        )
        members = checkpoint_to_storage(find_candidate_cells(fingerprints), folder)
        texts = checkpoint_to_storage(
            fingerprints.filter(col("n_shingles") > 0)
            .groupBy(*TEXT_KEY, "n_words", "point")
            .agg(F.min(struct(*DOC_KEY)).alias("first"))
            .select(*TEXT_KEY, "n_words", "point", "first.*")
            .withColumn("node", _encode_node_id()),
            folder,
        )
        members = checkpoint_to_storage(
            _prefilter_cells(members, texts, exact_threshold, block_weight, folder),
            folder,
        )
        texts = texts.drop("point")
        search = partial(
            _find_tile_edges, shingle_words=shingle_words, threshold=exact_threshold
        )
        edges = _find_similarity_edges(
            docs, texts, members, search, block_weight, folder
        )
        text_components = with_component(
            texts.select(*TEXT_KEY, "node"), "node", edges, folder=folder
        )
        representative = coalesce("component", _encode_node_id()).alias("leader")
        rows = join_adaptive_skew(fingerprints, text_components, TEXT_KEY, "left")
        return checkpoint_to_storage(
            rows.select(*DOC_KEY, "doc_id", "n_shingles", representative)
        )


def _encode_node_id() -> Column:
    """Encode ``DOC_KEY`` as an order-preserving string, so the smallest id is the smallest node."""
    unsigned = col("_doc").bitwiseXOR(SIGN_BIT)
    return concat(lpad(F.hex(unsigned), 16, "0"), F.hex("_version"))


def _decode_doc_id(node_col: str) -> Column:
    return conv(substring(node_col, 1, 16), 16, -10).cast("bigint").bitwiseXOR(SIGN_BIT)


def _prefilter_cells(
    members: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    block_weight: int,
    folder: str,
) -> DataFrame:
    """Drop members whose count vector rules out any match in their cell, before shuffling text."""
    assignments = split_into_blocks(
        members, texts, F.length("point") + TEXT_WEIGHT, block_weight, folder
    )
    tiles = build_intra_block_tiles(assignments.filter(col("blocks") == 1))
    prefilter = partial(_prefilter_tiles, threshold=threshold)
    schema = "cell bigint, member bigint"
    candidates = search_tiles(
        tiles, texts.select("member", "point"), prefilter, schema, payload="point"
    )
    return candidates.union(
        assignments.filter(col("blocks") > 1).select("cell", "member")
    )


def _find_similarity_edges(
    docs: DataFrame,
    texts: DataFrame,
    members: DataFrame,
    search: TileSearch,
    block_weight: int,
    folder: str,
) -> DataFrame:
    """Return enough edges between the nodes of distinct texts to connect every component."""
    candidate_keys = texts.join(
        members.select("member").distinct(), "member", "left_semi"
    )
    candidate_keys = checkpoint_to_storage(
        candidate_keys.select(*DOC_KEY, "member", "node", "n_words"), folder
    )
    candidates = checkpoint_to_storage(
        join_texts(docs, candidate_keys).dropDuplicates(DOC_KEY).drop(*DOC_KEY), folder
    )
    assignments = split_into_blocks(
        members, candidates, col("n_words") + TEXT_WEIGHT, block_weight, folder
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return checkpoint_to_storage(
            search_tiles(tiles, candidates, search, "a string, b string"), folder
        )

    edges = find_edges(build_intra_block_tiles(replicate_pivots(assignments)))
    multi_block = assignments.filter(col("blocks") > 1)
    if multi_block.isEmpty():
        return edges
    # A cell's largest component is already connected, so only other members probe across blocks.
    components = with_component(
        candidates.select("member", "node"), "node", edges, folder=folder
    )
    labelled = checkpoint_to_storage(
        join_adaptive_skew(multi_block, components, ["member"]), folder
    )
    sizes = labelled.groupBy("cell", "component").count()
    largest = sizes.groupBy("cell").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    remaining = join_adaptive_skew(labelled, largest, ["cell"]).filter(
        "component != largest.component"
    )
    remaining = checkpoint_to_storage(remaining.select(*multi_block.columns), folder)
    if remaining.isEmpty():
        return edges
    return edges.union(
        find_edges(build_cross_block_tiles(multi_block, remaining, block_weight))
    )


def _fingerprint_docs(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's keys, word and shingle counts, signatures and count vector."""

    def count_shingles(bucket_counts: np.ndarray, block: pa.RecordBatch) -> None:
        np.add.at(
            bucket_counts,
            _frequency_buckets(_shingle_sets(block["text"], shingle_words)[0]),
            1.0,
        )

    # Counts near the mean are mostly hash collisions. Higher counts are binned on a log2 scale.
    counts = aggregate_arrays(docs.select("text"), count_shingles, FREQUENCY_BUCKETS)
    frequency_levels = (
        np.log2(np.maximum(1, counts / (counts.mean() + 1)))
        .clip(0, 15)
        .astype(np.uint8)
    )
    broadcast_levels = share(docs.sparkSession, frequency_levels)
    fingerprint_udf = block_udf(
        lambda texts: _prefix_signatures(
            texts, shingle_words, threshold, broadcast_levels.value
        ),
        "n_words bigint, n_shingles bigint, signatures array<bigint>, n_indexed int, point binary",
    )
    rows = docs.select(
        *key_columns(),
        "doc_id",
        xxhash64("text").bitwiseAND(MEMBER_MASK).alias("member"),
        xxhash64(lit(1), "text").alias("check"),
        fingerprint_udf("text").alias("found"),
    )
    return rows.select(*DOC_KEY, "doc_id", *TEXT_KEY, "found.*")


def _frequency_buckets(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (FREQUENCY_BUCKETS - 1)


def _shingle_sets(
    texts: pa.Array, shingle_words: int, frequency_levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in ascending order, their offsets, and its word count.

    Rare shingles sort first according to ``frequency_levels``, with ties going to the longest.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    sizes = words.sizes
    n_words = words.counts
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = sizes_to_offsets(counts)
    positions = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    tokens = np.zeros(len(positions), np.uint64)
    length = np.zeros(len(positions), np.int64)
    for _ in range(shingle_words):
        in_bounds = positions < text_ends
        tokens = tokens * GOLDEN_GAMMA + hashes.take(positions, mode="clip") * in_bounds
        length += sizes.take(positions, mode="clip") * in_bounds
        positions += 1
    shortness = np.maximum(0, (1 << SHORTNESS_BITS) - 1 - length).astype(np.uint64)
    tokens = (shortness << HASH_BITS) | (mix64(tokens) >> (64 - HASH_BITS))
    if frequency_levels is not None:
        tokens |= frequency_levels[_frequency_buckets(tokens)].astype(np.uint64) << (
            SHORTNESS_BITS + HASH_BITS
        )
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return tokens[is_first[:-1]], sizes_to_offsets(sums(is_first, offsets)), n_words


def _prefix_signatures(
    texts: pa.Array,
    shingle_words: int,
    threshold: Fraction,
    frequency_levels: np.ndarray,
) -> pa.Array:
    """Build prefix-filter signatures by hashing each set's first tokens with a size class.

    A set is indexed for matches of at least its own size, which need a larger overlap, and probes
    for smaller matches. Those can fall in its own size class or in the one below.
    """
    tokens, offsets, n_words = _shingle_sets(texts, shingle_words, frequency_levels)
    sizes = np.diff(offsets)

    def min_overlap(ratio: Fraction) -> np.ndarray:
        return np.maximum(1, -(-sizes * ratio.numerator // ratio.denominator))

    min_match_size = min_overlap(threshold)
    n_probing = sizes - min_match_size + 1
    n_indexed = sizes - min_overlap(2 * threshold / (1 + threshold)) + 1
    class_width = max(0.1, -4 * math.log(threshold))
    classes = (
        np.log(np.column_stack([np.maximum(1, sizes), min_match_size])) // class_width
    )
    counts = np.column_stack(
        [n_probing, n_probing * (classes[:, 0] != classes[:, 1])]
    ).ravel()
    tags = np.repeat(classes.ravel().astype(np.uint64) * GOLDEN_GAMMA, counts)
    signatures = mix64(tokens[concat_ranges(np.repeat(offsets[:-1], 2), counts)] + tags)
    return to_struct(
        n_words=n_words,
        n_shingles=sizes,
        signatures=to_lists(signatures.view(np.int64), sizes_to_offsets(counts)[::2]),
        n_indexed=n_indexed.astype(np.int32),
        point=build_count_vectors(tokens, offsets, COARSE_TOKENS_PER_GROUP),
    )


def _prefilter_tiles(
    rows: pa.RecordBatch, tiles: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    vectors = rows["point"].to_pylist()
    is_candidate = np.zeros(len(rows), bool)
    for start, end in pairwise(tiles):
        points = fold_to_common_dimension(vectors[start:end])
        tree = CountTree(points, np.arange(end - start))
        for row, point in enumerate(points, start):
            if (
                not is_candidate[row]
                and len(neighbors := tree.candidates(point, threshold)) > 1
            ):
                is_candidate[start + neighbors] = True
    return rows.select(["cell", "member"]).filter(is_candidate)


def _find_tile_edges(
    rows: pa.RecordBatch, tiles: np.ndarray, shingle_words: int, threshold: Fraction
) -> pa.RecordBatch:
    tokens, offsets, _ = _shingle_sets(rows["text"], shingle_words)
    is_probe = np.asarray(rows["probes"])
    is_indexed = np.asarray(rows["indexed"])
    edges = []
    for start, end in pairwise(tiles):
        sets = (
            tokens[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        tile_edges = _build_spanning_forest(
            *sets, is_probe[start:end], is_indexed[start:end], threshold
        )
        edges += [(start + a, start + b) for a, b in tile_edges]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": rows["node"].take(a), "b": rows["node"].take(b)})


def _build_spanning_forest(
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
    threshold: Fraction,
) -> list[tuple[int, int]]:
    """Build a spanning forest of the similarity graph between a tile's probe and indexed sets.

    Each component is traversed from one seed set. Visited sets are removed from the trees, so they
    are never returned as candidates again.
    """
    points = fold_to_common_dimension(
        build_count_vectors(tokens, offsets, FINE_TOKENS_PER_GROUP).to_pylist()
    )
    sizes = np.diff(offsets)
    index_tree = CountTree(points, np.flatnonzero(is_indexed))
    probe_tree = (
        index_tree
        if (is_probe == is_indexed).all()
        else CountTree(points, np.flatnonzero(is_probe))
    )
    visited, edges = np.zeros(len(sizes), bool), []

    def mark_visited(rows: np.ndarray) -> list[int]:
        visited[rows] = True
        for tree in {index_tree, probe_tree}:
            tree.strike_off(rows)
        return rows.tolist()

    for seed in np.flatnonzero(is_probe):
        frontier = [] if visited[seed] else mark_visited(np.array([seed]))
        while frontier and not visited.all():
            row = frontier.pop()
            candidates = (index_tree if is_probe[row] else probe_tree).candidates(
                points[row], threshold
            )
            if not len(candidates):
                continue
            row_tokens = tokens[offsets[row] : offsets[row + 1]]
            candidate_tokens = tokens[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            is_shared = (
                row_tokens.take(
                    np.searchsorted(row_tokens, candidate_tokens), mode="clip"
                )
                == candidate_tokens
            )
            overlaps = sums(is_shared, sizes_to_offsets(sizes[candidates]))
            matches = mark_visited(
                candidates[
                    is_similar(overlaps, sizes[row], sizes[candidates], threshold)
                ]
            )
            edges += [(row, match) for match in matches]
            frontier += matches
    return edges
