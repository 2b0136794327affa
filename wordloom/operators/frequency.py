"""Counting, merging and ordering operators over frequency tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root


def count_by_key(rows: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Rows per key.  Spark aggregates partially before the shuffle, so only
    one row per key and input partition crosses the network."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_counts(counts: DataFrame, *keys: str, value: str = "cnt") -> DataFrame:
    """Sums partial counts per key in 64 bits; usable as combiner and reducer."""
    return counts.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def with_position(rows: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Adds the 1-based place of each row in the total order ``order``.

    The rows are range-partitioned and sorted within partitions, every row
    gets its index inside its partition, and a table of partition sizes (one
    row per partition, so its size is bounded by the partition count) is
    turned into running offsets and broadcast.  No task ever holds more than
    one range, unlike a window without ``partitionBy``.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Both branches below must see the same ranges, so these are materialised once.
    checkpoint_root(spark)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_row", "_first", "_offset")
    )


def top_n_per_group(rows: DataFrame, group: str, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with a 1-based rank.

    Spark plans ``row_number() <= n`` as a per-partition group limit ahead of
    the shuffle, so a hot group sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
