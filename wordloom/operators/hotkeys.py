"""A join with one row per key that spreads frequent keys over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, size: str, hot_keys: int = 1000) -> DataFrame:
    """Adds to each row the columns that ``per_key`` holds for its key; rows without one are left out.

    ``per_key`` has one row per key, and its column ``size`` says how many of ``rows`` hold it.  Adaptive execution can't
    split a join with an aggregate, so a key that holds a large part of the rows would end in one task.  Keys with over
    ``1 / hot_keys`` of all rows, of which there are fewer than ``hot_keys``, are therefore broadcast.  Their rows then
    take no part in the shuffled join: a hash of the whole row, which meets nothing there, deals them out evenly.
    """
    values = [c for c in per_key.columns if c != key]
    found = F.struct(*values)
    limit = per_key.agg(F.sum(size) / hot_keys).scalar()
    hot = per_key.where(F.col(size) > limit).select(key, found.alias("_hot"))
    others = per_key.select(key, F.xxhash64(key).alias("_place"), found.alias("_other"))
    place = F.when(F.col("_hot").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(*rows.columns))
    joined = rows.join(F.broadcast(hot), key, "left").withColumn("_place", place).join(others, [key, "_place"], "left")
    matched = joined.withColumn("_found", F.coalesce("_hot", "_other")).where(F.col("_found").isNotNull())
    return matched.select(*rows.columns, *[F.col("_found")[c].alias(c) for c in values])
