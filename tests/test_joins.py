import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id, when

from tests.support import assert_rows_equal, get_executed_plan, collect_rows, settings
from wreckoner.operators import joins, skew
from wreckoner.operators.repeats import fingerprint

# Simulate cluster-scale inputs by disabling auto-broadcast joins and AQE partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(6000, numPartitions=8).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    key = nullif(col("id") * 2, lit(10))
    return spark.range(2000).select(key.alias("key"), col("id").alias("value"))


def test_sampling_finds_hot_keys_and_estimates_their_size(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    skewed_df = spark.range(600_000).select(key.alias("key"))
    hot_keys = collect_rows(
        skew.find_hot_keys(skewed_df, ["key"], rows_per_share=10_000)
    )
    splits_by_key = {hot_key.key: num_splits for hot_key, num_splits in hot_keys}
    assert splits_by_key == pytest.approx({0: 20, None: 10}, abs=2)
    assert skew.find_hot_keys(skewed_df, ["key"], rows_per_share=400_000) is None


@pytest.mark.parametrize("may_broadcast", [False, True])
def test_semi_join_broadcasts_only_when_allowed(rows, lookup, may_broadcast):
    joined_df = joins.semi_join(rows, lookup, ["key"], may_broadcast=may_broadcast)
    joined_df.collect()
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == may_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, rows, lookup, how):
    expected = rows.join(lookup, "key", how).collect()
    with settings(spark, LARGE_SCALE_CONF):
        assert_rows_equal(
            joins.join_salted(rows, lookup, ["key"], how, rows_per_salt=50), expected
        )
        assert_rows_equal(
            joins.join_adaptive_skew(rows, lookup, ["key"], how), expected
        )


def test_salting_distributes_hot_and_null_keys_across_partitions(spark, rows, lookup):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = joins.join_salted(rows, lookup, ["key"], "left", rows_per_salt=20)
        partition_sizes = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count("value")
        )
        assert max(size for _, size, _ in collect_rows(partition_sizes)) < 6000 / 5


def test_salted_join_preserves_rows_when_hot_keys_exceed_limit(
    rows, lookup, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    rows = rows.withColumn("key", col("id") % 20)
    joined_df = joins.join_salted(rows, lookup, ["key"], rows_per_salt=50)
    assert_rows_equal(joined_df, rows.join(lookup, "key").collect())


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.join_salted(rows, lookup, ["key"], "full")


def test_aqe_splits_skewed_partition_when_other_side_is_aggregated(spark, rows, lookup):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, LARGE_SCALE_CONF | low_skew_threshold_conf):
        totals = joins.semi_join(rows, lookup, ["key"]).groupBy("key").agg(F.sum("id"))
        totals.collect()
        assert "skew=true" in get_executed_plan(totals)


def test_counts_join_pairs_without_materialising_them(spark):
    def make_join_input(column_name):
        return spark.range(1_000_000).select(
            lit(7).alias("key"), (col("id") % 2).alias(column_name)
        )

    pair_counts = joins.count_join_pairs(
        make_join_input("a"), make_join_input("b"), ["key"]
    )
    assert_rows_equal(
        pair_counts, [(7, a, b, 500_000**2) for a in (0, 1) for b in (0, 1)]
    )


def test_pair_counts_deduplicate_by_fingerprint_for_hot_and_regular_keys(rows, lookup):
    duplicated_df = rows.union(rows)
    left_df = duplicated_df.select(
        "key", (col("id") % 2).alias("odd"), *fingerprint(duplicated_df)
    )
    expected = rows.join(lookup, "key").groupBy("key", col("id") % 2, "value").count()
    assert_rows_equal(
        joins.count_join_pairs(left_df, lookup, ["key"], rows_per_task=100),
        expected.collect(),
    )
