import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tests import brute_force
from tests.llm.corpus import make_documents_df, mutate, generate_text, run_sql, words_of
from tests.support import assert_rows_equal
from wreckoner.llm import cells, queries, queries_sql
from wreckoner.llm.count_tree import CountTree, is_similar
from wreckoner.llm.jaccard_join import jaccard_components


def shingles(text, size):
    words = words_of(text.lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def test_count_tree_returns_only_points_meeting_similarity_bound():
    rng = np.random.default_rng(1)
    threshold = Fraction(4, 5)
    points = rng.poisson(2, (30, 32))[rng.integers(30, size=700)] + rng.poisson(
        0.3, (700, 32)
    )
    tree = CountTree(points, np.arange(100, 700))
    tree.strike_off(np.arange(50, 200))
    for point in points[:60]:
        meets_bound = is_similar(
            np.minimum(points, point).sum(axis=1),
            point.sum(),
            points.sum(axis=1),
            threshold,
        )
        assert sorted(tree.candidates(point, threshold)) == [
            n for n in np.flatnonzero(meets_bound) if n >= 200
        ]


@pytest.mark.parametrize(
    ("size", "percent", "block_weight"),
    [(3, 90, 1_000_000), (5, 80, 3_000), (1, 50, 5_000), (2, 100, 3_000)],
)
def test_components_match_all_pairs_comparison(spark, size, percent, block_weight):
    rng, texts = random.Random(size), ["", "A b", "a B", "a b c"]
    for seed, length in enumerate([4, 10, 22, 60, 61, 150]):
        variants = [generate_text(seed, length).split()]
        for _ in range(45):
            variants.append(
                mutate(
                    rng.choice(variants),
                    rng.randint(0, 3),
                    generate_text(9, 50).split(),
                    rng,
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    sets = [shingles(text, size) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    components = brute_force.find_connected_components(range(len(sets)), edges)
    result = jaccard_components(
        make_documents_df(spark, enumerate(texts)), size, percent / 100, block_weight
    )
    assert_rows_equal(
        result,
        [
            (doc_id, len(sets[doc_id]), component)
            for doc_id, component in components.items()
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 12).split()
    second = generate_text(2, 11).split()
    docs = make_documents_df(
        spark, enumerate(map(" ".join, [first, first[:-1], second, second[:-1]]))
    )
    assert_rows_equal(
        jaccard_components(docs, 3, 0.9), [(0, 10, 0), (1, 9, 0), (2, 9, 2), (3, 8, 3)]
    )


def test_skewed_candidate_cell_is_split_into_bounded_tiles(spark):
    signatures = array(lit(-1), lit(-2), col("id")).alias("signatures")
    items = spark.range(30_000).select(
        col("id").alias("member"), signatures, lit(2).alias("n_indexed")
    )
    blocks = cells.split_into_blocks(
        cells.find_candidate_cells(items), items, lit(1), 1_000, None
    )
    tile_sizes = [
        row["count"]
        for row in cells.build_intra_block_tiles(blocks)
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert sum(tile_sizes) == 30_000 and max(tile_sizes) < 1_200


def test_near_duplicate_groups_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_rows_equal(queries.near_duplicate_groups(spark, corpus_dir), expected)
