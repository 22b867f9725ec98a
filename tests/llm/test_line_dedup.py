import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, levenshtein, mutate, generate_text
from tests.support import assert_rows_equal
from wreckoner.llm.edit_distance import (
    BITS_PER_EDIT,
    bigram_parities,
    segment_signatures,
    is_within_edit_distance,
)
from wreckoner.llm.line_dedup import dedup_lines, find_repeated_lines


@cache
def close_pairs():
    rng, pairs = random.Random(1), []
    for _ in range(1200):
        first = rng.choices([1, 2, 3], k=rng.choice([0, 2, 10, 19, 21, 30, 33, 64]))
        second = mutate(first, rng.randint(0, 6), [1, 2, 3], rng)
        pairs.append((*sorted((first, second), key=len), levenshtein(first, second)))
    return pairs


@pytest.mark.parametrize("limit", range(5))
def test_banded_edit_distance_matches_full_levenshtein(limit):
    for first, second, distance in close_pairs():
        assert is_within_edit_distance(np.array(second), np.array(first), limit) == (
            distance <= limit
        )


def test_candidate_filters_have_no_false_negatives():
    for shorter, longer, distance in close_pairs():
        if len(shorter) >= 10 and distance <= min(3, len(shorter) // 10):
            packed_pair = np.array(shorter + longer, np.uint32), np.cumsum(
                [0, len(shorter), len(longer)]
            )
            signatures, offsets, n_indexed = segment_signatures(*packed_pair, 3, 10)
            assert set(signatures[: n_indexed[0]]) & set(signatures[offsets[1] :])
            assert (
                np.bitwise_count(np.bitwise_xor(*bigram_parities(*packed_pair).T)).sum()
                <= BITS_PER_EDIT * distance
            )


@pytest.mark.parametrize("block_weight", [1_000_000, 2_000])
def test_removed_lines_match_brute_force_comparison(spark, block_weight):
    rng = random.Random(2)
    originals = [
        generate_text(n, 9, "abcñ🚗")[:size]
        for n, size in enumerate([8, 11, 20, 29, 31, 40])
    ]
    lines = [
        "".join(mutate(rng.choice(originals), rng.randint(0, 5), "xé", rng))
        for _ in range(240)
    ]
    expected = defaultdict(list)
    for index, line in enumerate(map(str.strip, lines)):
        limits = (
            (other, min(3, len(line) // 10, len(other) // 10))
            for other in map(str.strip, lines[:index])
        )
        is_exact_duplicate = any(map(str.isalnum, line)) and line in map(
            str.strip, lines[:index]
        )
        if is_exact_duplicate or any(
            0 < k >= abs(len(line) - len(other)) and levenshtein(line, other) <= k
            for other, k in limits
        ):
            expected[index // 6].append(index % 6)
    docs = make_documents_df(
        spark, [(n, "\n".join(lines[6 * n : 6 * n + 6])) for n in reversed(range(40))]
    )
    assert_rows_equal(
        find_repeated_lines(docs, block_weight=block_weight).drop("_version"),
        expected.items(),
    )


def test_keeps_first_occurrence_blank_lines_and_braces(spark):
    long_line = generate_text(1, 20_000)
    texts = [
        f"All rights reserved\n\n}}\n{long_line}\n\n}}\n  All rights reserved\r",
        f"x{long_line[:-1]}\nAll rights reserved.\nNo rights reserved",
        "All rights reserved",
    ]
    assert_rows_equal(
        dedup_lines(make_documents_df(spark, enumerate(texts))),
        [
            (0, 7, 1, [6], f"All rights reserved\n\n}}\n{long_line}\n\n}}"),
            (1, 3, 2, [0, 1], "No rights reserved"),
            (2, 1, 1, [0], ""),
        ],
    )


def test_short_lines_are_removed_only_as_exact_duplicates(spark):
    texts = [
        "Menu\n}\n42\nMenu\n\n日本\n----------",
        " Menu\r\nMenu.\n}\n\n42\n日本\n----------",
    ]
    assert_rows_equal(
        dedup_lines(make_documents_df(spark, enumerate(texts))).select(
            "doc_id", "removed_lines", "text"
        ),
        [(0, [3], "Menu\n}\n42\n\n日本\n----------"), (1, [0, 4, 5, 6], "Menu.\n}\n")],
    )
    deduplicated = dedup_lines(
        make_documents_df(spark, [(1, "\n".join(["Top"] * 200))])
    )
    assert_rows_equal(deduplicated.select("n_removed", "text"), [(199, "Top")])
