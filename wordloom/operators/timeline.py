"""Carries the latest value of each key forward in time, also for a key with a large part of all rows.

A window over all rows of a key would put them into one task.  Here the timeline
of every key is cut into chunks.  Within a chunk a window finds the latest value;
where there is none yet, the last value of the chunks before it counts.  That one
comes from a table with a row for each key and chunk, whose size follows the time
span and not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SECONDS = 6 * 3600


def with_latest(
    rows: DataFrame, key: str, seconds: str, value: Column, name: str, now: bool, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Adds ``name``: the latest non-null ``value`` of the same key, or null.

    With ``now`` the rows of the same second count too; otherwise only earlier
    ones do, and a key must have one row at most for each second.  Values of the
    same key and second must be equal or null.  Null keys are one key.
    """
    rows = rows.withColumn("_value", value).withColumn("_chunk", F.floor(F.col(seconds) / chunk_seconds))
    inside = Window.partitionBy(key, "_chunk").orderBy(seconds)
    inside = inside.rangeBetween(Window.unboundedPreceding, 0) if now else inside.rowsBetween(Window.unboundedPreceding, -1)
    valued = F.when(F.col("_value").isNotNull(), F.col(seconds))
    chunks = rows.groupBy(F.col(key).alias("_k"), F.col("_chunk").alias("_c")).agg(F.max_by("_value", valued).alias("_last"))
    before = Window.partitionBy("_k").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("_k", "_c", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    found = rows.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside))
    return (
        found.join(carried, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_chunk") == F.col("_c")))
        .withColumn(name, F.coalesce("_inside", "_carried"))
        .drop("_value", "_chunk", "_inside", "_carried", "_k", "_c")
    )
