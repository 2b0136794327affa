"""What users did over time, from the action lines of a log folder.

Event times have a resolution of one second, and lines without one are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.time import utc_date
from wordloom.operators.timeline import with_latest
from wordloom.plans.logs import _ACTIONS, log_lines, timed_actions

DAY_SECONDS = 86400


# ---------------------------------------------------------------- pure forms


def searches_before_purchases(lines: DataFrame) -> DataFrame:
    """Every purchase with the same key's latest search at or before it: ``(path, byte_offset, key, purchase_time,
    search_time, wait_seconds)``."""
    wanted = timed_actions(lines).where(F.col("action").isin("search", "purchase"))
    timed = wanted.select("path", "byte_offset", "key", "action", F.unix_seconds("event_time").alias("at"))
    search = F.when(F.col("action") == "search", F.col("at"))
    return with_latest(timed, "key", "at", search, "searched", now=True).where("action = 'purchase'").select(
        "path",
        "byte_offset",
        "key",
        F.timestamp_seconds("at").alias("purchase_time"),
        F.timestamp_seconds("searched").alias("search_time"),
        (F.col("at") - F.col("searched")).alias("wait_seconds"),
    )


def _login_changes(lines: DataFrame) -> DataFrame:
    """``(at, change)``: a row for each second in which a key logged in or out, and whether it is one user more or less.

    A key that logs in and out in the same second is logged out.
    """
    wanted = timed_actions(lines).where(F.col("action").isin("login", "logout"))
    states = wanted.groupBy("key", F.unix_seconds("event_time").alias("at")).agg(
        F.min(F.when(F.col("action") == "login", 1).otherwise(0)).alias("state")
    )
    followed = with_latest(states, "key", "at", F.col("state"), "before", now=False)
    return followed.select("at", (F.col("state") - F.coalesce("before", F.lit(0))).alias("change"))


def peak_logins(lines: DataFrame) -> DataFrame:
    """``(day, peak, peak_at)``: the greatest number of keys logged in at one instant of each UTC day with a login or logout.

    The changes are summed up for each second, and then within each day on top of
    the total of the days before, so no task gets more than the seconds of a day.
    """
    changes = _login_changes(lines)
    day = F.floor(F.col("at") / DAY_SECONDS)
    # Midnight counts as an instant of the day even if nothing happens then.
    midnights = changes.select((day * DAY_SECONDS).alias("at"), F.lit(0).alias("change")).distinct()
    seconds = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", day)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("day").agg(F.sum("change").alias("total"))
    carried = days.select("day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = seconds.withColumn("inside", F.sum("change").over(inside)).join(carried, "day")
    most = F.max(F.struct((F.col("inside") + F.col("carried")).alias("users"), (-F.col("at")).alias("less"))).alias("most")
    return counted.groupBy("day").agg(most).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("most.users").alias("peak"),
        F.timestamp_seconds(-F.col("most.less")).alias("peak_at"),
    )


def retention(lines: DataFrame) -> DataFrame:
    """``(cohort_week, weeks_later, users)``: of the keys first seen in a week, how many were active in it and each later one."""
    # 1970-01-05 was a Monday.
    week = F.floor((F.unix_date(utc_date("event_time")) - 4) / 7)
    active = timed_actions(lines).select("key", week.alias("week")).distinct()
    first = active.groupBy("key").agg(F.min("week").alias("first"))
    return active.join(first, active["key"].eqNullSafe(first["key"])).groupBy("first", "week").agg(F.count(F.lit(1)).alias("users")).select(
        F.date_from_unix_date((F.col("first") * 7 + 4).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("first")).cast("int").alias("weeks_later"),
        "users",
    )


# ---------------------------------------------------------------- table forms


def last_search_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searches_before_purchases(log_lines(spark, tables_dir))


def peak_logged_in_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_logins(log_lines(spark, tables_dir))


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention(log_lines(spark, tables_dir))


# ------------------------------------------------------- the same results as DuckDB SQL

LAST_SEARCH_BEFORE_PURCHASE_SQL = f"""
WITH a AS (SELECT * FROM {_ACTIONS} WHERE event_time IS NOT NULL)
SELECT p.path, p.byte_offset, p.key, any_value(p.event_time) AS purchase_time, max(s.event_time) AS search_time,
       (epoch(any_value(p.event_time)) - epoch(max(s.event_time)))::BIGINT AS wait_seconds
FROM a p LEFT JOIN a s ON s.action = 'search' AND s.key = p.key AND s.event_time <= p.event_time
WHERE p.action = 'purchase' GROUP BY p.path, p.byte_offset, p.key
"""

# A user is logged in from a login to the next line of another second; every start and midnight is tried as the peak.
PEAK_LOGGED_IN_USERS_SQL = f"""
WITH s AS (SELECT key, epoch(event_time)::BIGINT AS t, bool_and(action = 'login') AS inside
           FROM {_ACTIONS} WHERE event_time IS NOT NULL AND action IN ('login', 'logout') GROUP BY key, t),
spans AS (SELECT key, t, inside, coalesce(lead(t) OVER (PARTITION BY key ORDER BY t), 99999999999) AS until FROM s),
tried AS (SELECT DISTINCT t FROM s UNION SELECT DISTINCT t - t % 86400 FROM s),
n AS (SELECT tried.t, count(spans.key) AS users FROM tried
      LEFT JOIN spans ON spans.inside AND spans.t <= tried.t AND tried.t < spans.until GROUP BY tried.t)
SELECT DATE '1970-01-01' + (t // 86400)::INTEGER AS day, max(users)::BIGINT AS peak,
       to_timestamp(arg_min(t, (-users, t))) AS peak_at
FROM n GROUP BY day
"""

WEEKLY_USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT key, date_trunc('week', timezone('UTC', event_time))::DATE AS week FROM {_ACTIONS} WHERE event_time IS NOT NULL),
f AS (SELECT key, week, min(week) OVER (PARTITION BY key) AS first FROM a)
SELECT first AS cohort_week, ((week - first) // 7)::INTEGER AS weeks_later, count(*)::BIGINT AS users FROM f GROUP BY 1, 2
"""
