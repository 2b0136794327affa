"""Gap-based sessionization that stays parallel for a single very active key.

A plain ``lag`` window partitioned by key puts all events of one key into one
task; a crawler key with a tenth of all events would then serialize the job.
Instead the timeline of every key is cut into fixed chunks (an hour by
default):

1. Within each ``(key, chunk)`` a window finds the local sessions.  A hot key
   is spread over as many tasks as it has active chunks.
2. Each chunk is summarised by its first and last local session.  A chunk
   continues the previous active chunk of its key when its first event is at
   most ``gap`` after that chunk's last event.  The summaries hold one row per
   active chunk, so the window over them is bounded by the time span, not by
   the number of events.
3. Every local session is labelled with the start of the session it belongs
   to (its own start, or that of a session carried over from earlier chunks),
   and sessions are aggregated per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str = "key",
    ts: str = "event_time",
    gap_seconds: int = 1800,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """``(key, session_start, session_end, actions)``; a gap above ``gap_seconds``
    starts a new session, a gap of exactly ``gap_seconds`` continues it."""
    gap = gap_seconds * 1_000_000
    chunk = chunk_seconds * 1_000_000
    e = events.where(F.col(ts).isNotNull()).select(
        F.col(key).alias("k"), F.unix_micros(F.col(ts)).alias("t")
    ).withColumn("c", F.floor(F.col("t") / chunk))

    w_local = Window.partitionBy("k", "c").orderBy("t")
    prev = F.lag("t").over(w_local)
    starts = e.withColumn("_new", F.when(prev.isNull() | (F.col("t") - prev > gap), 1).otherwise(0))
    starts = starts.withColumn(
        "s", F.sum("_new").over(w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    local = starts.groupBy("k", "c", "s").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n")
    )

    chunks = local.groupBy("k", "c").agg(
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.max("end").alias("last_end"),
        F.max("s").alias("sessions"),
    )
    w_chunks = Window.partitionBy("k").orderBy("c")
    prev_end = F.lag("last_end").over(w_chunks)
    prev_sessions = F.lag("sessions").over(w_chunks)
    prev_last_start = F.lag("last_start").over(w_chunks)
    joins = prev_end.isNotNull() & (F.col("first_start") - prev_end <= gap)
    anchored = chunks.withColumn(
        "_v",
        F.when(~joins, F.col("first_start")).when(prev_sessions > 1, prev_last_start),
    ).withColumn(
        "anchor_first",
        F.last("_v", ignorenulls=True).over(w_chunks.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).select("k", "c", "anchor_first")

    labelled = local.join(anchored, ["k", "c"]).withColumn(
        "anchor", F.when(F.col("s") == 1, F.col("anchor_first")).otherwise(F.col("start"))
    )
    return labelled.groupBy("k", "anchor").agg(
        F.min("start").alias("_start"), F.max("end").alias("_end"), F.sum("n").alias("actions")
    ).select(
        F.col("k").alias(key),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("actions").cast("long").alias("actions"),
    )
