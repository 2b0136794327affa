"""Tab-separated user and action records routed by file name, and their join.

A log folder mixes user files and action files.  A line's side comes from its
file's base name: containing ``user`` (case-sensitive) makes it a user line,
otherwise containing ``action`` makes it an action line, anything else is
ignored.  Blank lines are dropped; fields are split on TAB after trailing TABs
are removed; a user line needs 3 fields and an action line 4, extra fields are
ignored, and shorter lines are malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import file_name, is_blank, tab_fields
from wordloom.functions.time import parse_event_time

USER_FIELDS = ("key", "name", "gender")
ACTION_FIELDS = ("key", "action", "raw_time", "ip")


def route_by_file_name(lines: DataFrame) -> DataFrame:
    """Adds ``side`` ('user' or 'action') and drops lines of other files and blank lines."""
    name = file_name("path")
    side = F.when(name.contains("user"), "user").when(name.contains("action"), "action")
    return lines.withColumn("side", side).where(F.col("side").isNotNull() & ~is_blank("line"))


def _fields(lines: DataFrame, side: str, keep: Sequence[str] = ()) -> DataFrame:
    routed = route_by_file_name(lines).where(F.col("side") == side)
    return routed.select("path", "byte_offset", "line", *keep, tab_fields("line").alias("_f"))


def user_records(lines: DataFrame) -> DataFrame:
    """Well-formed user lines: ``(path, byte_offset, key, name, gender)``."""
    f = _fields(lines, "user").where(F.size("_f") >= len(USER_FIELDS))
    return f.select("path", "byte_offset", *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(USER_FIELDS)])


def action_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Well-formed action lines: ``(path, byte_offset, key, action, raw_time, event_time, ip)`` and the columns to ``keep``.

    ``event_time`` is NULL when the time field is in none of the accepted formats.
    """
    f = _fields(lines, "action", keep).where(F.size("_f") >= len(ACTION_FIELDS))
    cols = [F.get(F.col("_f"), i).alias(n) for i, n in enumerate(ACTION_FIELDS)]
    return f.select("path", "byte_offset", *cols, *keep).select(
        "path", "byte_offset", "key", "action", "raw_time", parse_event_time("raw_time").alias("event_time"), "ip", *keep
    )


def malformed_records(lines: DataFrame) -> DataFrame:
    """Routed, non-blank lines with too few fields for their side, with a reason."""
    routed = route_by_file_name(lines).select("path", "byte_offset", "line", "side", tab_fields("line").alias("_f"))
    need = F.when(F.col("side") == "user", len(USER_FIELDS)).otherwise(len(ACTION_FIELDS))
    return routed.where(F.size("_f") < need).select(
        "path", "byte_offset", "line", F.concat(F.col("side"), F.lit("_too_few_fields")).alias("reason")
    )


def unparsed_time_records(lines: DataFrame) -> DataFrame:
    """Well-formed action lines whose time field could not be read."""
    f = _fields(lines, "action").where(F.size("_f") >= len(ACTION_FIELDS)).withColumn("raw_time", F.get("_f", F.lit(2)))
    return f.where(parse_event_time("raw_time").isNull()).select(
        "path", "byte_offset", "line", F.lit("no_event_time").alias("reason")
    )


def join_users_actions(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Inner equi-join on the exact, untrimmed key; duplicates on both sides multiply.

    The join strategy is left to the planner: adaptive execution turns it into
    a broadcast join when the user side is measured small at run time and
    splits skewed keys (a crawler key, say) across tasks otherwise.
    """
    u = users.select("key", F.col("name").alias("u1"), F.col("gender").alias("u2"))
    a = actions.select("key", F.col("action").alias("a1"), F.col("raw_time").alias("a2"), F.col("ip").alias("a3"))
    return u.join(a, "key", "inner").select("key", "u1", "u2", "a1", "a2", "a3")
