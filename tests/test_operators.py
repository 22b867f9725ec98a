import random
from collections import defaultdict
from itertools import combinations, groupby, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from tests import brute_force
from tests.support import assert_rows_equal, collect_rows, settings
from wreckoner.operators.components import with_component
from wreckoner.operators.cooccurrence import find_repeated_cooccurrences
from wreckoner.operators.edits import one_edit_patterns, one_replacement_patterns
from wreckoner.operators.itemsets import frequent_itemsets
from wreckoner.operators.keyed import first_per_key, keys_without_match, intersect_keys
from wreckoner.operators.ranking import filter_rank_range, top_k, with_tied_rank
from wreckoner.operators.repeats import select_deduplicated
from wreckoner.operators.sequences import sequence_rows
from wreckoner.operators.skew import find_hot_keys


@pytest.fixture
def table(spark):
    def create_df(columns, rows):
        return spark.createDataFrame(
            pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
        )

    return create_df


def test_rankings_sort_null_measures_last_and_null_labels_first(table):
    totals = table("label n", [("b", 2), ("a", 2), (None, 2), ("z", None), ("c", -1)])
    assert collect_rows(top_k(totals, 2, "n", "label")) == [(None, 2, 1), ("a", 2, 2)]
    assert collect_rows(filter_rank_range(totals, 4, 9, "n", "label")) == [
        ("c", -1, 4),
        ("z", None, 5),
    ]


def test_tied_labels_get_same_rank(table):
    totals = table("label n", [("a", 5), ("b", 5), ("c", 2), ("d", 1), ("e", 1)])
    ranks = with_tied_rank(totals, "n").select("label", "place")
    assert_rows_equal(ranks, zip("abcde", [1, 1, 3, 4, 4]))


def test_first_per_key_sorts_nulls_last(table):
    df = table(
        "key a b", [(1, None, "a"), (1, 2, None), (1, 2, "z"), (None, None, None)]
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["a", "b"]), [(1, 2, "z"), (None, None, None)]
    )


def test_keys_without_match_treats_null_condition_as_false(table):
    df = table("key hit", [(1, None), (2, False), (2, True), (3, False)])
    assert_rows_equal(keys_without_match(df, ["key"], col("hit")), [(1,), (3,)])


def test_intersect_keys_returns_distinct_non_null_keys(table):
    left = table("key", zip([1, 1, 2, 2, None]))
    right = table("key", zip([1, 1, 3, 3, None]))
    assert_rows_equal(intersect_keys(left, right, ["key"]), [(1,)])


def test_fingerprints_distinguish_same_values_in_different_columns(table):
    texts = [None, "", "a", "aa", " "]
    numbers = [None, 0, 1]
    distinct_rows = list(product(texts, texts, texts, numbers, numbers))
    df = table("a b c m n", distinct_rows * 2)
    assert_rows_equal(select_deduplicated(df, "n"), (row[-1:] for row in distinct_rows))


def test_deduplication_compares_nested_columns_in_full(table):
    df = table("key parts", [(1, ["a", None]), (1, [None, "a"]), (1, [None, "a"])])
    assert_rows_equal(select_deduplicated(df, "key"), [(1,), (1,)])


def test_itemset_at_minimum_support_is_frequent(table):
    baskets = [(["b", "a", "a", None], 1), (["a", "b", "c"], 3), (["a"], 2), ([], 2)]
    itemsets = frequent_itemsets(table("items n", baskets), "items", "n", one_in=2)
    assert_rows_equal(
        itemsets, [(["a"], 6, 0.75), (["a", "b"], 4, 0.5), (["b"], 4, 0.5)]
    )


@pytest.mark.parametrize(
    "rows_per_share", [1, 50, 1000], ids=["all hot", "some hot", "none hot"]
)
def test_sequences_continue_across_partitions(spark, table, rows_per_share):
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 12 + [f"key {i}" for i in range(18)]
    rows = [(rng.choice(keys), step, rng.random() < 0.3) for step in range(600)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = list(group)
        steps = [None, *(step for _, step, _ in group), None]
        for i, row in enumerate(group):
            prior_flag_count = sum(flag for _, _, flag in group[:i])
            expected.append((*row, i + 1, prior_flag_count, steps[i], steps[i + 2]))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = table("key step flag", rows)
        hot_keys = find_hot_keys(df, ["key"], rows_per_share)
        result = sequence_rows(df, ["key"], ["step"], hot_keys, col("flag"))
        neighbours = {name: col(name)["step"] for name in ("previous", "next")}
        assert_rows_equal(result.withColumns(neighbours), expected)


def generate_graph_edges(shape):
    rng = random.Random(2)
    if shape == "chain":
        return [(node, node + 1) for node in range(999)]
    if shape == "hub":
        return [(999, node) for node in range(0, 999)]
    return [(rng.randrange(1000), rng.randrange(1000)) for _ in range(700)]


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_connected_components_merge_across_tasks(spark, table, shape):
    edges = generate_graph_edges(shape)
    labelled = with_component(
        spark.range(1010), "id", table("a b", edges), edges_per_task=150
    )
    assert_rows_equal(
        labelled, brute_force.find_connected_components(range(1010), edges).items()
    )


def assert_patterns_match_neighbour_pairs(patterns, texts):
    groups = patterns.groupBy("gap", "rest").agg(
        sort_array(collect_list("text")).alias("all")
    )
    shared = collect_rows(groups.filter(F.size("all") > 1).select("all"))
    pairs = combinations(sorted(texts), 2)
    expected = {pair for pair in pairs if brute_force.is_one_edit_apart(*pair)}
    assert (
        expected
        and {pair for (group,) in shared for pair in combinations(group, 2)} == expected
    )


def test_texts_share_pattern_iff_edit_distance_is_one(table):
    texts = {
        "".join(letters)
        for size in range(1, 6)
        for letters in product("aÑ🚗", repeat=size)
    }
    long_text = "".join(random.Random(3).choices("abc ", k=20_000))
    for i in (0, 141, 142, 10_000, 19_999):
        texts |= {
            long_text,
            long_text[:i] + long_text[i + 1 :],
            long_text[:i] + "!" + long_text[i + 1 :],
        }
    assert_patterns_match_neighbour_pairs(
        one_edit_patterns(table("text", zip(texts)), "text"), texts
    )


@pytest.mark.parametrize("length", [2, 5, 8, 9])
def test_codes_share_pattern_iff_hamming_distance_is_one(table, length):
    rng = random.Random(length)
    codes = {"".join(rng.choices("aÑ🚗", k=length)) for _ in range(300)}
    patterns = one_replacement_patterns(table("text", zip(codes)), "text", length)
    assert_patterns_match_neighbour_pairs(patterns, codes)


def test_repeated_cooccurrences_match_brute_force(table):
    rng = random.Random(4)
    items = [f"item {i}" for i in range(60)] + ["everywhere"] * 20 + [None]
    groups = [*range(50), *[-1] * 25, None]
    memberships = [(rng.choice(items), rng.choice(groups)) for _ in range(400)]
    groups_by_item = defaultdict(set)
    for item, group in memberships:
        if item is not None and group is not None:
            groups_by_item[item].add(group)
    expected = [
        (a, b, group)
        for a, b in combinations(sorted(groups_by_item), 2)
        if len(shared_groups := groups_by_item[a] & groups_by_item[b]) > 1
        for group in shared_groups
    ]
    assert_rows_equal(
        find_repeated_cooccurrences(
            table("thing place", memberships), "thing", "place"
        ),
        expected,
    )


def test_cooccurrences_avoid_pair_explosion_on_skewed_group_and_item(spark):
    """Enumerating the item pairs in group -1, or item -1's group pairs, would produce 5e9 rows."""
    id_col, size = col("id"), 100_000
    memberships = array(
        struct(id_col.alias("item"), lit(-1).cast("long").alias("group")),
        struct(id_col.alias("item"), id_col.alias("group")),
        struct(lit(-1).cast("long").alias("item"), (id_col - 1).alias("group")),
    )
    result = find_repeated_cooccurrences(
        spark.range(size).select(inline(memberships)), "item", "group"
    )
    assert collect_rows(result.groupBy("item_a").count()) == [(-1, 2 * (size - 1))]
