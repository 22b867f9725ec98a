"""Remove lines that duplicate an earlier line in the corpus, exactly or within a few edits."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wreckoner.llm.cells import (
    MEMBER_MASK,
    TileSearch,
    split_into_blocks,
    find_candidate_cells,
    search_tiles,
    build_cross_block_tiles,
    build_intra_block_tiles,
)
from wreckoner.llm.edit_distance import (
    BITS_PER_EDIT,
    bigram_parities,
    segment_signatures,
    is_within_edit_distance,
)
from wreckoner.llm.ragged import (
    from_lists,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    batch_slices,
    to_lists,
)
from wreckoner.llm.tasks import (
    DOC_KEY,
    join_annotations,
    join_texts,
    select_keyed_texts,
    map_blocks,
    checkpoint_to_storage,
)
from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.sources.scratch import temporary_folder

# Together, these columns form a 120-bit hash of a line.
LINE_KEY = ["member", "check"]
OCCURRENCE_KEY = [*DOC_KEY, "number"]
OCCURRENCE_SCHEMA = (
    "_doc bigint, _version int, number int, member bigint, check bigint, size int, "
    "signatures array<bigint>, n_indexed int"
)
# Fixed overhead added to each line's length, so block weight also caps the lines per block.
LINE_WEIGHT = 250
BLOCK_WEIGHT = 500_000
MAX_PAIRS_PER_BATCH = 1 << 19


def dedup_lines(
    docs: DataFrame, max_edits: int = 3, chars_per_edit: int = 10
) -> DataFrame:
    """Return each ``doc_id`` and ``text`` without the lines found by :func:`find_repeated_lines`.

    ``n_lines`` is the original line count, or 0 for a null text, which stays null.
    ``removed_lines`` holds the zero-based indices of the ``n_removed`` removed lines.
    """
    duplicates = find_repeated_lines(docs, max_edits, chars_per_edit)
    text = col("row.text")
    removed = coalesce("removed_lines", array().cast("array<int>"))
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return join_annotations(docs.select("doc_id", "text"), duplicates).select(
        "row.doc_id",
        coalesce(n_newlines + 1, lit(0)).cast("bigint").alias("n_lines"),
        size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed_lines"),
        _deduplicated_text().alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 3, chars_per_edit: int = 10
) -> DataFrame:
    """Remove duplicate lines from ``text`` and drop any rows that become blank as a result."""
    duplicates = find_repeated_lines(docs, max_edits, chars_per_edit)
    rows = join_annotations(docs, duplicates).withColumn(
        "row", col("row").withField("text", _deduplicated_text())
    )
    return rows.filter(isnull("removed_lines") | col("row.text").rlike(r"\S")).select(
        "row.*"
    )


def find_repeated_lines(
    docs: DataFrame,
    max_edits: int = 3,
    chars_per_edit: int = 10,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``DOC_KEY`` and ``removed_lines`` for each document that has duplicate lines.

    Lines are split on newlines, trimmed before comparison, and ordered by document and then by line
    number. A line is removed if any earlier line, removed or not, is similar: at most one edit away
    per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``. Lines too short to
    allow an edit are removed only as exact duplicates. Such short lines are always kept if they
    contain no letter or digit, as with blank lines and braces.
    """
    limits = {"max_edits": max_edits, "chars_per_edit": chars_per_edit}
    with temporary_folder(docs.sparkSession) as folder:
        fingerprints = map_blocks(
            select_keyed_texts(docs),
            partial(_fingerprint_lines, **limits),
            OCCURRENCE_SCHEMA,
        )
        occurrences = checkpoint_to_storage(fingerprints, folder)
        members = checkpoint_to_storage(find_candidate_cells(occurrences), folder)
        lines = checkpoint_to_storage(
            occurrences.groupBy(*LINE_KEY, "size").agg(
                F.min(struct(*OCCURRENCE_KEY)).alias("first"),
                count("*").alias("copies"),
            ),
            folder,
        )
        search = partial(_find_near_duplicate_lines, **limits)
        near_duplicates = _edit_distance_join(
            docs, lines, members, search, block_weight, folder
        )
        duplicates = lines.join(
            near_duplicates.withColumn("echo", lit(True)), LINE_KEY, "left"
        ).filter(col("echo") | (col("copies") > 1))
        removed = join_adaptive_skew(
            occurrences.select(*LINE_KEY, *OCCURRENCE_KEY), duplicates, LINE_KEY
        ).filter(col("echo") | (struct(*OCCURRENCE_KEY) != col("first")))
        line_numbers = sort_array(collect_set("number")).alias("removed_lines")
        return checkpoint_to_storage(removed.groupBy(*DOC_KEY).agg(line_numbers))


def _edit_distance_join(
    docs: DataFrame,
    lines: DataFrame,
    members: DataFrame,
    search: TileSearch,
    block_weight: int,
    folder: str,
) -> DataFrame:
    """Find near-duplicates: lines that first occur after a similar but not identical line."""
    candidates = (
        lines.join(members.select("member").distinct(), "member", "left_semi")
        .groupBy("first._doc", "first._version")
        .agg(collect_list(struct(*LINE_KEY, "size", "first.number")).alias("wanted"))
    )

    def with_text(doc_lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("text", doc_lines[line["number"]])
        )

    candidate_docs = join_texts(
        docs, checkpoint_to_storage(candidates, folder)
    ).dropDuplicates(DOC_KEY)
    texts = checkpoint_to_storage(
        candidate_docs.select(*DOC_KEY, inline(_apply_to_lines("text", with_text))),
        folder,
    )
    assignments = split_into_blocks(
        members, texts, col("size") + LINE_WEIGHT, block_weight, folder
    )

    def find_near_duplicates(tiles: DataFrame) -> DataFrame:
        return checkpoint_to_storage(
            search_tiles(tiles, texts, search, "member bigint, check bigint"), folder
        )

    near_duplicates = find_near_duplicates(build_intra_block_tiles(assignments))
    multi_block = assignments.filter(col("blocks") > 1)
    if not multi_block.isEmpty():
        unmatched_lines = texts.select(*LINE_KEY).join(
            near_duplicates, LINE_KEY, "left_anti"
        )
        remaining = checkpoint_to_storage(
            multi_block.join(unmatched_lines, "member", "left_semi"), folder
        )
        near_duplicates = near_duplicates.union(
            find_near_duplicates(
                build_cross_block_tiles(multi_block, remaining, block_weight)
            )
        )
    return near_duplicates.distinct()


def _apply_to_lines(text_col: str, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to a text's lines, splitting only once however often they are used."""
    return transform(array(split(text_col, "\n")), function)[0]


def _deduplicated_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    deduplicated = _apply_to_lines("row.text", join_retained_lines)
    return when(isnull("removed_lines"), col("row.text")).otherwise(deduplicated)


def _code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    characters = np.frombuffer(
        "".join(lines.to_pylist()).encode("utf-32-le"), np.uint32
    )
    return characters, sizes_to_offsets(pc.utf8_length(lines).to_numpy())


def _fingerprint_lines(
    block: pa.RecordBatch, max_edits: int, chars_per_edit: int
) -> pa.RecordBatch:
    """Return a fingerprint row for each line that is eligible for removal.

    Only lines long enough to allow an edit get signatures, and only once per block.
    """
    lines, offsets = from_lists(pc.split_pattern(block["text"], "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    sizes = pc.utf8_length(lines).to_numpy()
    has_alnum = np.asarray(pc.match_substring_regex(lines, r"[\p{L}\p{N}]"))
    eligible = np.flatnonzero((sizes >= chars_per_edit) | has_alnum)
    lines = lines.take(eligible)
    doc_indices = parent_indices(offsets)[eligible]
    sizes = sizes[eligible]
    digests = b"".join(map(xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_pylist()))
    member, checksum = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    first_indices = np.sort(np.unique(checksum, return_index=True)[1])
    first_indices = first_indices[sizes[first_indices] >= chars_per_edit]
    signatures, signature_offsets, indexed_counts = segment_signatures(
        *_code_points(lines.take(first_indices)), max_edits, chars_per_edit
    )
    n_signatures, n_indexed = np.zeros((2, len(lines)), np.int32)
    n_signatures[first_indices], n_indexed[first_indices] = (
        np.diff(signature_offsets),
        indexed_counts,
    )
    return pa.record_batch(
        {
            **{name: block[name].take(doc_indices) for name in DOC_KEY},
            "number": (eligible - offsets[doc_indices]).astype(np.int32),
            "member": member & MEMBER_MASK,
            "check": checksum.copy(),
            "size": sizes.astype(np.int32),
            "signatures": to_lists(
                signatures.view(np.int64), sizes_to_offsets(n_signatures)
            ),
            "n_indexed": n_indexed,
        }
    )


def _find_near_duplicate_lines(
    rows: pa.RecordBatch, tiles: np.ndarray, max_edits: int, chars_per_edit: int
) -> pa.RecordBatch:
    """Return the keys of probe lines that have an earlier, similar indexed line in their tile."""
    characters, offsets = _code_points(pc.ascii_trim_whitespace(rows["text"]))
    sizes = np.diff(offsets)
    parities = bigram_parities(characters, offsets)
    rank = np.argsort(
        np.lexsort([rows[name].to_numpy() for name in reversed(OCCURRENCE_KEY)])
    )
    probes, indexed = (
        np.flatnonzero(np.asarray(rows[role])) for role in ("probes", "indexed")
    )
    sort_key = (parent_indices(tiles) << 32) + sizes
    indexed = indexed[np.argsort(sort_key[indexed])]
    low = np.searchsorted(sort_key[indexed], sort_key[probes] - max_edits, "left")
    n_candidates = (
        np.searchsorted(sort_key[indexed], sort_key[probes] + max_edits, "right") - low
    )

    def get_line(index: int) -> np.ndarray:
        return characters[offsets[index] : offsets[index + 1]]

    near_duplicates = []
    for batch in batch_slices(n_candidates, MAX_PAIRS_PER_BATCH):
        later = np.repeat(probes[batch], n_candidates[batch])
        earlier = indexed[concat_ranges(low[batch], n_candidates[batch])]
        in_order = rank[earlier] < rank[later]
        later, earlier = later[in_order], earlier[in_order]
        limit = np.minimum(
            max_edits, np.minimum(sizes[later], sizes[earlier]) // chars_per_edit
        )
        hamming_distance = sum(
            np.bitwise_count(bits[later] ^ bits[earlier]).astype(int)
            for bits in parities
        )
        is_candidate = hamming_distance <= BITS_PER_EDIT * limit
        later, earlier, limit = (
            later[is_candidate],
            earlier[is_candidate],
            limit[is_candidate].tolist(),
        )
        for start, end in pairwise(run_offsets(later)):
            probe = get_line(later[start])
            if any(
                is_within_edit_distance(probe, get_line(earlier[i]), limit[i])
                for i in range(start, end)
            ):
                near_duplicates.append(later[start])
    return rows.select(LINE_KEY).take(pa.array(near_duplicates, pa.int64()))
