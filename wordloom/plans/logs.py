"""Jobs over a folder of web-host logs: user files and daily action files.

Lines are routed to the user or action side by file name (see
:mod:`wordloom.operators.records`).  Every query reads ``log_lines`` through
:func:`distinct_lines`, so a line loaded twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import file_name
from wordloom.functions.time import file_day_midnight_seconds, utc_date, utc_hour_start
from wordloom.operators.graph import connected_components
from wordloom.operators.hotkeys import join_per_key
from wordloom.operators.records import action_records, join_users_actions, user_records
from wordloom.operators.sessions import sessionize
from wordloom.sources.tables import distinct_lines, read_line_table, table_path

LOG_TABLE = "log_lines"


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of the log table in a folder of tables."""
    return distinct_lines(read_line_table(spark, table_path(tables_dir, LOG_TABLE)))


# ---------------------------------------------------------------- pure forms


def timed_actions(lines: DataFrame) -> DataFrame:
    """Action records that carry a readable event time."""
    return action_records(lines).where(F.col("event_time").isNotNull())


def hourly_counts(lines: DataFrame) -> DataFrame:
    return timed_actions(lines).groupBy(utc_hour_start("event_time").alias("window_start"), "action").agg(
        F.count(F.lit(1)).alias("lines")
    )


def daily_users(lines: DataFrame) -> DataFrame:
    return timed_actions(lines).groupBy(utc_date("event_time").alias("day")).agg(
        F.count_distinct("key").alias("users")
    )


def estimated_daily_users(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct keys per day from mergeable HyperLogLog sketches.

    The sketch keeps exact coupon lists while a day is small and switches to
    ``2**lg_k`` registers when it grows; ``lg_k`` 16 gives a relative standard
    error of about 0.4%, so a 2% bound lies five standard errors away.  The
    sketch skips empty strings, so every key is prefixed with one fixed
    character to keep the empty key countable.
    """
    return timed_actions(lines).groupBy(utc_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), F.col("key")), lg_k)).cast("double").alias("users_est")
    )


def user_sessions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    return sessionize(timed_actions(lines), "key", "event_time", gap_seconds)


def ip_components(lines: DataFrame) -> DataFrame:
    """Keys linked through shared IP addresses, labelled by the smallest key.

    Every IP links its keys to the smallest key seen with it (a star, never
    all pairs), and the components of the resulting key graph are found with
    :func:`connected_components`.
    """
    actions = action_records(lines).select("key", "ip")
    usable = actions.where(~F.col("ip").isin("", "-")).distinct()
    hub = usable.groupBy("ip").agg(F.min("key").alias("hub"), F.count(F.lit(1)).alias("keys"))
    edges = join_per_key(usable, hub, "ip", "keys").select(F.col("key").alias("u"), F.col("hub").alias("v"))
    nodes = actions.select(F.col("key").alias("node"))
    return connected_components(nodes, edges).select(F.col("node").alias("key"), "component")


def actions_by_user(lines: DataFrame) -> DataFrame:
    return action_records(lines).groupBy("key").agg(
        F.count(F.lit(1)).alias("actions"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def actions_by_type(lines: DataFrame) -> DataFrame:
    return action_records(lines).groupBy("action").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("key").alias("users")
    )


def users_lacking_actions(lines: DataFrame) -> DataFrame:
    keys = action_records(lines).select("key").distinct()
    return user_records(lines).join(keys, "key", "left_anti").select("key", "name", "gender")


def actions_lacking_user(lines: DataFrame) -> DataFrame:
    users = user_records(lines).select("key").distinct()
    per_key = action_records(lines).groupBy("key").agg(F.count(F.lit(1)).alias("actions"))
    return per_key.join(users, "key", "left_anti")


def join_sizes(lines: DataFrame) -> DataFrame:
    """Per key on both sides: user rows, action rows and their product."""
    u = user_records(lines).groupBy("key").agg(F.count(F.lit(1)).alias("user_rows"))
    a = action_records(lines).groupBy("key").agg(F.count(F.lit(1)).alias("action_rows"))
    return u.join(a, "key").withColumn("pairs", F.col("user_rows") * F.col("action_rows"))


def key_conflicts(lines: DataFrame) -> DataFrame:
    per_key = user_records(lines).groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("name", "gender").alias("records")
    )
    return per_key.where(F.col("lines") >= 2)


def logins_by_ip(lines: DataFrame) -> DataFrame:
    logins = action_records(lines).where(F.col("action") == "login")
    return logins.groupBy("ip").agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("key").alias("users"))


def latest_actions(lines: DataFrame) -> DataFrame:
    """The latest timed action per key; ties go to the greater path, then offset.

    ``max_by`` is aggregated partially on every task, so a hot key never
    gathers its lines in one place.
    """
    latest = timed_actions(lines).groupBy("key").agg(
        F.max_by(
            F.struct("action", "event_time", "ip"),
            F.struct("event_time", "path", "byte_offset"),
        ).alias("_l")
    )
    return latest.select("key", "_l.action", "_l.event_time", "_l.ip")


def late_lines(lines: DataFrame) -> DataFrame:
    """Timed action lines whose event time is before the day in their file name."""
    midnight = file_day_midnight_seconds(file_name("path"))
    timed = timed_actions(lines).withColumn("_midnight", midnight)
    return timed.where(F.unix_seconds("event_time") < F.col("_midnight")).select(
        "path",
        "byte_offset",
        "event_time",
        (F.col("_midnight") - F.unix_seconds("event_time")).cast("long").alias("late_seconds"),
    )


def user_action_rows(lines: DataFrame) -> DataFrame:
    return join_users_actions(user_records(lines), action_records(lines))


# ---------------------------------------------------------------- table forms


def user_action_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_action_rows(log_lines(spark, tables_dir))


def user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_records(log_lines(spark, tables_dir))


def action_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return action_records(log_lines(spark, tables_dir))


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_counts(log_lines(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_users(log_lines(spark, tables_dir))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimated_daily_users(log_lines(spark, tables_dir))


def sessionize_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(log_lines(spark, tables_dir))


def ip_user_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_components(log_lines(spark, tables_dir))


def actions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions_by_user(log_lines(spark, tables_dir))


def action_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions_by_type(log_lines(spark, tables_dir))


def users_without_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_lacking_actions(log_lines(spark, tables_dir))


def actions_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions_lacking_user(log_lines(spark, tables_dir))


def join_size_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_sizes(log_lines(spark, tables_dir))


def user_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_conflicts(log_lines(spark, tables_dir))


def logins_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logins_by_ip(log_lines(spark, tables_dir))


def latest_action_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_actions(log_lines(spark, tables_dir))


def late_action_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines(log_lines(spark, tables_dir))


# ------------------------------------------------------- the same results as DuckDB SQL

_ROUTED = """(
  SELECT path, byte_offset, line,
         CASE WHEN regexp_extract(path, '[^/]*$') LIKE '%user%' THEN 'user'
              WHEN regexp_extract(path, '[^/]*$') LIKE '%action%' THEN 'action' END AS side,
         string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
  FROM (SELECT DISTINCT path, byte_offset, line FROM log_lines)
  WHERE regexp_matches(line, '[^\\x00-\\x20]'))"""

_USERS = f"(SELECT path, byte_offset, f[1] AS key, f[2] AS name, f[3] AS gender FROM {_ROUTED} WHERE side = 'user' AND len(f) >= 3)"

_EVENT_TIME = """CASE
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t || '+0000', '%Y-%m-%d %H:%M:%S%z')
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(left(t, 19) || '+0000', '%Y-%m-%dT%H:%M:%S%z')
  WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(t || '+0000', '%d/%m/%Y %H:%M%z')
  WHEN regexp_full_match(t, '[0-9]{9,10}') THEN to_timestamp(t::BIGINT)
END"""

_ACTIONS = f"""(
  SELECT path, byte_offset, key, action, t AS raw_time, ({_EVENT_TIME}) AS event_time, ip FROM (
    SELECT path, byte_offset, f[1] AS key, f[2] AS action, f[3] AS t, f[4] AS ip
    FROM {_ROUTED} WHERE side = 'action' AND len(f) >= 4))"""

USER_ACTION_JOIN_SQL = f"""
SELECT u.key, u.name AS u1, u.gender AS u2, a.action AS a1, a.raw_time AS a2, a.ip AS a3
FROM {_USERS} u JOIN {_ACTIONS} a ON u.key = a.key
"""

USER_TABLE_SQL = f"SELECT path, byte_offset, key, name, gender FROM {_USERS}"

ACTION_LOG_TABLE_SQL = f"SELECT path, byte_offset, key, action, raw_time, event_time, ip FROM {_ACTIONS}"

HOURLY_ACTION_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, action, count(*)::BIGINT AS lines
FROM {_ACTIONS} WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(DISTINCT key)::BIGINT AS users
FROM {_ACTIONS} WHERE event_time IS NOT NULL GROUP BY 1
"""

SESSIONIZE_ACTIONS_SQL = f"""
WITH a AS (SELECT key, event_time FROM {_ACTIONS} WHERE event_time IS NOT NULL),
g AS (SELECT key, event_time,
             CASE WHEN lag(event_time) OVER (PARTITION BY key ORDER BY event_time) IS NULL
                    OR epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY key ORDER BY event_time)) > 1800
                  THEN 1 ELSE 0 END AS new FROM a),
s AS (SELECT key, event_time, sum(new) OVER (PARTITION BY key ORDER BY event_time
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT key, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS actions
FROM s GROUP BY key, sid
"""

ACTIONS_PER_USER_SQL = f"""
SELECT key, count(*)::BIGINT AS actions, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {_ACTIONS} GROUP BY key
"""

ACTION_TYPE_COUNTS_SQL = f"""
SELECT action, count(*)::BIGINT AS lines, count(DISTINCT key)::BIGINT AS users FROM {_ACTIONS} GROUP BY action
"""

USERS_WITHOUT_ACTIONS_SQL = f"""
SELECT key, name, gender FROM {_USERS} u WHERE NOT EXISTS (SELECT 1 FROM {_ACTIONS} a WHERE a.key = u.key)
"""

ACTIONS_WITHOUT_USER_SQL = f"""
SELECT key, count(*)::BIGINT AS actions FROM {_ACTIONS} a
WHERE NOT EXISTS (SELECT 1 FROM {_USERS} u WHERE u.key = a.key) GROUP BY key
"""

JOIN_SIZE_PER_KEY_SQL = f"""
SELECT key, user_rows, action_rows, (user_rows * action_rows)::BIGINT AS pairs
FROM (SELECT key, count(*)::BIGINT AS user_rows FROM {_USERS} GROUP BY key)
JOIN (SELECT key, count(*)::BIGINT AS action_rows FROM {_ACTIONS} GROUP BY key) USING (key)
"""

USER_KEY_CONFLICTS_SQL = f"""
SELECT key, count(*)::BIGINT AS lines, count(DISTINCT (name, gender))::BIGINT AS records
FROM {_USERS} GROUP BY key HAVING count(*) >= 2
"""

LOGINS_PER_IP_SQL = f"""
SELECT ip, count(*)::BIGINT AS logins, count(DISTINCT key)::BIGINT AS users
FROM {_ACTIONS} WHERE action = 'login' GROUP BY ip
"""

LATEST_ACTION_PER_USER_SQL = f"""
SELECT key, action, event_time, ip FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY event_time DESC, path DESC, byte_offset DESC) AS rn
  FROM {_ACTIONS} WHERE event_time IS NOT NULL) WHERE rn = 1
"""

LATE_ACTION_LINES_SQL = f"""
SELECT path, byte_offset, event_time, (epoch(midnight) - epoch(event_time))::BIGINT AS late_seconds FROM (
  SELECT path, byte_offset, event_time,
         CAST(try_strptime(regexp_extract(regexp_extract(path, '[^/]*$'), '^actions-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.log$', 1)
              || ' +0000', '%Y-%m-%d %z') AS TIMESTAMPTZ) AS midnight
  FROM {_ACTIONS} WHERE event_time IS NOT NULL)
WHERE midnight IS NOT NULL AND event_time < midnight
"""

PUNCTUAL_ACTIONS_SQL = f"""
SELECT window_start, action, count(*)::BIGINT AS lines
FROM (SELECT path, byte_offset, action, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start
      FROM {_ACTIONS.replace("log_lines", "live_lines")} WHERE event_time IS NOT NULL)
JOIN (SELECT path, byte_offset, min(arrived_at) AS first FROM live_lines GROUP BY ALL) USING (path, byte_offset)
WHERE first <= window_start + INTERVAL 7 HOUR GROUP BY ALL
"""
