"""The join that spreads frequent keys equals a plain join and uses several tasks for one key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordloom.operators.hotkeys import join_per_key


@pytest.fixture()
def shuffled_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _rows(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, None).otherwise(F.concat(F.lit("k"), F.col("id") % 4001))
    return spark.range(30000).select(key.alias("key"), F.col("id").alias("n")).unionByName(
        spark.createDataFrame([("hot", 0), ("", 1), ("unknown", 2)], "key string, n bigint")
    )


def test_equals_a_plain_join_and_spreads_the_frequent_key(spark, shuffled_joins):
    rows = _rows(spark)
    per_key = rows.where("key != 'unknown'").groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.max("n").alias("top"))
    got, expected = join_per_key(rows, per_key, "key", "size"), rows.join(per_key, "key").select("key", "n", "size", "top")
    assert got.columns == expected.columns
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    tasks = got.where("key = 'hot'").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 4 and max(t["count"] for t in tasks) < 5000


def test_empty_sides(spark):
    rows = _rows(spark)
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    assert join_per_key(rows.where("false"), per_key, "key", "size").isEmpty()
    assert join_per_key(rows, per_key.where("false"), "key", "size").isEmpty()
