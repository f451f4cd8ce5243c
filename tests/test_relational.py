import pytest
from pyspark.sql.functions import count_distinct, expr, repeat, spark_partition_id

from flowlantern.operators import relational
from flowlantern.operators.relational import (
    broadcast_join,
    create_constant_table,
    choose_join_strategy,
    join_null_safe,
    deduplicate_within_batches,
    salted_join,
)
from flowlantern.runtime import session_settings
from tests.comparing import assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have the key "hot" and another third a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END")
    return spark.range(2400, numPartitions=8).withColumn("key", key)


@pytest.fixture
def names(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), ("5", 4), ("unused", 5)]
    return create_constant_table(spark, rows, "key string, code int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, names, how):
    assert_rows_equal(
        salted_join(skewed, names, ["key"], how),
        join_null_safe(skewed, names, ["key"], how),
    )


def test_salted_join_distributes_hot_keys_across_partitions(as_if_large, skewed, names):
    joined_df = salted_join(skewed, names, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partitions_per_key["hot"] >= 4 and partitions_per_key[None] >= 4


def test_salt_count_scales_with_key_frequency_not_shuffle_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 100)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        hot_keys = relational.find_hot_keys(
            skewed.filter("key <> 'hot' OR key IS NULL OR id < 450"), ["key"]
        )
    assert {num_salts: len(keys) for num_salts, keys in hot_keys.items()} == {
        8: 1,
        2: 1,
    }


def test_long_strings_count_toward_broadcast_limit(names, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 1000)
    assert choose_join_strategy(names) is broadcast_join
    assert (
        choose_join_strategy(names.withColumn("key", repeat("key", 100))) is salted_join
    )


def test_batch_deduplication_is_partition_local_and_preserves_distinct_rows(skewed):
    deduplicated_df = deduplicate_within_batches(skewed.select("key"))
    assert_rows_equal(deduplicated_df.distinct(), skewed.select("key").distinct())
    assert (
        deduplicated_df.filter("key = 'hot'").count()
        == deduplicated_df.filter("key IS NULL").count()
        == 8
    )
