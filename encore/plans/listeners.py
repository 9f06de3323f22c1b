"""Listener behaviour: activity, sessions, subscription history, churn, retention.

A *listener* is an identified user: a user_id that is neither NULL nor empty.
Dates are UTC dates of the event's epoch-ms ts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import iso_week_monday, utc_date, utc_instant
from encore.functions.text import is_listener, platform_of
from encore.operators.sessions import gap_sessions, value_runs

SESSION_GAP_MS = 30 * 60 * 1000


def _is_play() -> F.Column:
    return F.col("page") == "NextSong"


def listener_events(events: DataFrame) -> DataFrame:
    return events.where(is_listener("user_id"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct listeners with any event, all events and plays."""
    ev = events.where(F.col("ts").isNotNull())
    return ev.groupBy(utc_date("ts").alias("activity_date")).agg(
        F.countDistinct(F.when(is_listener("user_id"), F.col("user_id"))).alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).alias("plays"),
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Per UTC (year, month): distinct active listeners and those paying at some point."""
    ev = listener_events(events).where(F.col("ts").isNotNull())
    t = utc_instant("ts")
    return ev.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
    )


def error_rate_daily(events: DataFrame) -> DataFrame:
    """Per UTC date: events, HTTP 404 errors and their share."""
    ev = events.where(F.col("ts").isNotNull())
    daily = ev.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == 404).alias("errors")
    )
    return daily.withColumn("error_rate", F.col("errors") / F.col("events"))


def user_agent_platforms(events: DataFrame) -> DataFrame:
    """Events and distinct listeners per device platform read from the user agent."""
    return events.groupBy(platform_of("user_agent").alias("platform")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.when(is_listener("user_id"), F.col("user_id"))).alias("listeners"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per (session_id, user_id): events, plays, first/last ts and duration."""
    ev = events.where(F.col("session_id").isNotNull())
    return ev.groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.max("ts") - F.min("ts")).alias("duration_ms"),
    )


def sessionize_by_gap(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from event times: a new one after more than ``gap_ms`` idle."""
    ev = listener_events(events).where(F.col("ts").isNotNull())
    sessions = gap_sessions(
        ev,
        "user_id",
        "ts",
        gap_ms,
        {"events": F.lit(1), "plays": F.when(_is_play(), 1).otherwise(0)},
    )
    return sessions.select("user_id", "session_start", "session_end", "events", "plays")


def user_level_history(events: DataFrame) -> DataFrame:
    """Periods of unchanged subscription level per listener, with validity interval."""
    ev = listener_events(events).where(F.col("ts").isNotNull() & F.col("level").isNotNull())
    return value_runs(ev, "user_id", "ts", "level").select(
        "user_id", "level", "valid_from", "valid_to"
    )


def monthly_upgrades(events: DataFrame) -> DataFrame:
    """Upgrades (free -> paid) and downgrades (paid -> free) per UTC month."""
    periods = user_level_history(events)
    order = Window.partitionBy("user_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    prev = F.lag("level").over(order)
    changes = periods.withColumn("prev_level", prev)
    up = (F.col("level") == "paid") & (F.col("prev_level") == "free")
    down = (F.col("level") == "free") & (F.col("prev_level") == "paid")
    t = utc_instant("valid_from")
    return (
        changes.where(up | down)
        .groupBy(F.year(t).alias("year"), F.month(t).alias("month"))
        .agg(F.count_if(up).alias("upgrades"), F.count_if(down).alias("downgrades"))
    )


def upgrade_funnel_monthly(events: DataFrame) -> DataFrame:
    """Per UTC month: listeners who viewed the upgrade page, who submitted an
    upgrade, who did both, and the share of viewers who submitted.

    Pages compare exactly ('Upgrade', 'Submit Upgrade'); rows with NULL ts
    are left out.
    """
    ev = listener_events(events).where(F.col("ts").isNotNull())
    t = utc_instant("ts")
    per_user = ev.groupBy(F.year(t).alias("year"), F.month(t).alias("month"), "user_id").agg(
        F.bool_or(F.col("page") == "Upgrade").alias("viewed"),
        F.bool_or(F.col("page") == "Submit Upgrade").alias("submitted"),
    )
    funnel = (
        per_user.where(F.col("viewed") | F.col("submitted"))
        .groupBy("year", "month")
        .agg(
            F.count_if("viewed").alias("viewers"),
            F.count_if("submitted").alias("submitters"),
            F.count_if(F.col("viewed") & F.col("submitted")).alias("converted"),
        )
    )
    return funnel.withColumn(
        "conversion", F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers"))
    )


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners who cancelled: first cancellation ts and activity before it.

    The cancellation row itself joins back, so every churned listener keeps a
    row even with no activity before it.
    """
    ev = listener_events(events)
    churn = (
        ev.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min("ts").alias("churn_ts"))
    )
    before = F.col("ts") < F.col("churn_ts")
    return (
        ev.join(churn, "user_id")
        .groupBy("user_id")
        .agg(
            F.min("churn_ts").alias("churn_ts"),
            F.count_if(before & _is_play()).alias("plays_before"),
            F.countDistinct(F.when(before, F.col("session_id"))).alias("sessions_before"),
        )
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One activity profile per listener."""
    ev = listener_events(events)
    track = F.when(
        _is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull(),
        F.struct("song", "artist"),
    )
    return ev.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).alias("plays"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct(track).alias("distinct_tracks"),
        F.count_if(F.col("page") == "Thumbs Up").alias("thumbs_up"),
        F.count_if(F.col("page") == "Thumbs Down").alias("thumbs_down"),
        F.count_if(F.col("level") == "paid").alias("paid_events"),
    )


def retention_weekly_cohorts(events: DataFrame) -> DataFrame:
    """Listeners per first-activity ISO week and how many are active each later week.

    A listener's cohort is the least of its active weeks, taken by a window
    over its (listener, week) rows (one per active week); the cohort's size is
    its count at offset 0, where each member appears exactly once.
    """
    ev = listener_events(events).where(F.col("ts").isNotNull())
    active = ev.select("user_id", iso_week_monday("ts").alias("week")).distinct()
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    offsets = (
        active.withColumn("cohort_week", cohort_week)
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    return offsets.select("cohort_week", "week_offset", size.alias("cohort_size"), "active_users")


def song_transitions(events: DataFrame) -> DataFrame:
    """Counts of (track, next track) pairs within sessions (item_in_session one apart).

    Identical plays are counted once per position first; a transition's count
    is then the product of the two positions' counts, which is what pairing
    every repeated row gives, without materialising the repeats.
    """
    p = events.where(
        _is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("session_id").isNotNull()
    )
    at = p.groupBy("session_id", "item_in_session", "song", "artist").agg(F.count(F.lit(1)).alias("n"))
    a = at.alias("a")
    b = at.alias("b")
    pairs = a.join(
        b,
        (F.col("a.session_id") == F.col("b.session_id"))
        & (F.col("b.item_in_session").cast("bigint") == F.col("a.item_in_session").cast("bigint") + 1),
    )
    return pairs.groupBy(
        F.col("a.song").alias("from_song"),
        F.col("a.artist").alias("from_artist"),
        F.col("b.song").alias("to_song"),
        F.col("b.artist").alias("to_artist"),
    ).agg(F.sum(F.col("a.n") * F.col("b.n")).cast("bigint").alias("transitions"))


def latest_user_rows(events: DataFrame) -> DataFrame:
    """One row per listener from its newest event (NULL ts ignored), with last_seen_ts.

    Rows at the same newest ts are ordered by their attribute values, so the
    winner does not depend on row order or batching.
    """
    ev = listener_events(events).where(F.col("ts").isNotNull())
    newest = F.max(F.struct("ts", "first_name", "last_name", "gender", "level")).alias("m")
    return ev.groupBy("user_id").agg(newest).select(
        "user_id",
        F.col("m.first_name").alias("first_name"),
        F.col("m.last_name").alias("last_name"),
        F.col("m.gender").alias("gender"),
        F.col("m.level").alias("level"),
        F.col("m.ts").alias("last_seen_ts"),
    )


def merge_latest_users(current: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Upsert a batch of events into a users table: newer last_seen_ts wins.

    Merging the same batch twice leaves the table unchanged, and the result
    does not depend on the order batches arrive in.
    """
    incoming = latest_user_rows(batch_events)
    both = current.select(*incoming.columns).unionByName(incoming)
    newest = F.max(F.struct("last_seen_ts", "first_name", "last_name", "gender", "level")).alias("m")
    return both.groupBy("user_id").agg(newest).select(
        "user_id",
        F.col("m.first_name").alias("first_name"),
        F.col("m.last_name").alias("last_name"),
        F.col("m.gender").alias("gender"),
        F.col("m.level").alias("level"),
        F.col("m.last_seen_ts").alias("last_seen_ts"),
    )


# The same results as SQL (DuckDB dialect) over play_log.

_UTC_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_LISTENER = "user_id IS NOT NULL AND user_id <> ''"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_UTC_DAY} AS activity_date,
       count(DISTINCT CASE WHEN {_LISTENER} THEN user_id END) AS active_users,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM play_log WHERE ts IS NOT NULL GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users
FROM play_log WHERE ts IS NOT NULL AND {_LISTENER} GROUP BY 1, 2
"""

ERROR_RATE_DAILY_SQL = f"""
SELECT {_UTC_DAY} AS event_date, count(*) AS events,
       count(*) FILTER (WHERE status = 404) AS errors,
       count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM play_log WHERE ts IS NOT NULL GROUP BY 1
"""

USER_AGENT_PLATFORMS_SQL = f"""
SELECT CASE WHEN user_agent IS NULL THEN NULL
            WHEN contains(user_agent, 'iPhone') THEN 'iPhone'
            WHEN contains(user_agent, 'iPad') THEN 'iPad'
            WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
       count(*) AS events, count(DISTINCT CASE WHEN {_LISTENER} THEN user_id END) AS listeners
FROM play_log GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS duration_ms
FROM play_log WHERE session_id IS NOT NULL GROUP BY 1, 2
"""

SESSIONIZE_BY_GAP_SQL = f"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
            FROM play_log WHERE {_LISTENER} AND ts IS NOT NULL))
GROUP BY user_id, sid
"""

USER_LEVEL_HISTORY_SQL = f"""
SELECT user_id, level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, turn) AS valid_to
FROM (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, turn) AS prev
      FROM (SELECT user_id, ts, level,
                   -- levels at one ts: the one that holds already comes first
                   CASE WHEN lo = hi THEN 0
                        WHEN (coalesce(sure = hi, false) <> (ties % 2 = 1)) = (level = hi) THEN 0 ELSE 1 END AS turn
            FROM (SELECT *, count(*) OVER (PARTITION BY user_id, singles ORDER BY ts
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            - CASE WHEN singles > 0 THEN 1 ELSE 0 END AS ties,
                         first_value(lo) OVER (PARTITION BY user_id, singles ORDER BY ts) AS first_lo,
                         CASE WHEN singles > 0 THEN first_lo END AS sure
                  FROM (SELECT *, count(*) FILTER (WHERE lo = hi) OVER (PARTITION BY user_id ORDER BY ts) AS singles
                        FROM (SELECT user_id, ts, min(level) AS lo, max(level) AS hi FROM play_log
                              WHERE {_LISTENER} AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL)))
            JOIN (SELECT DISTINCT user_id, ts, level FROM play_log WHERE level IS NOT NULL) USING (user_id, ts)))
WHERE prev IS NULL OR prev <> level
"""

MONTHLY_UPGRADES_SQL = f"""
WITH periods AS ({USER_LEVEL_HISTORY_SQL}),
changes AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY valid_from, valid_to NULLS LAST) AS prev FROM periods)
SELECT CAST(year(make_timestamp(valid_from * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(valid_from * 1000)) AS INTEGER) AS month,
       count(*) FILTER (WHERE level = 'paid' AND prev = 'free') AS upgrades,
       count(*) FILTER (WHERE level = 'free' AND prev = 'paid') AS downgrades
FROM changes
WHERE (level = 'paid' AND prev = 'free') OR (level = 'free' AND prev = 'paid')
GROUP BY 1, 2
"""

UPGRADE_FUNNEL_MONTHLY_SQL = f"""
SELECT year, month, count(*) FILTER (WHERE viewed) AS viewers,
       count(*) FILTER (WHERE submitted) AS submitters,
       count(*) FILTER (WHERE viewed AND submitted) AS converted,
       CASE WHEN count(*) FILTER (WHERE viewed) > 0
            THEN count(*) FILTER (WHERE viewed AND submitted) / count(*) FILTER (WHERE viewed) END AS conversion
FROM (SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
             CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, user_id,
             coalesce(bool_or(page = 'Upgrade'), false) AS viewed,
             coalesce(bool_or(page = 'Submit Upgrade'), false) AS submitted
      FROM play_log WHERE {_LISTENER} AND ts IS NOT NULL GROUP BY 1, 2, 3)
WHERE viewed OR submitted
GROUP BY 1, 2
"""

CHURNED_USERS_SQL = f"""
WITH ev AS (SELECT * FROM play_log WHERE {_LISTENER}),
churn AS (SELECT user_id, min(ts) AS churn_ts FROM ev
          WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY 1)
SELECT c.user_id, c.churn_ts,
       count(*) FILTER (WHERE e.page = 'NextSong' AND e.ts < c.churn_ts) AS plays_before,
       count(DISTINCT CASE WHEN e.ts < c.churn_ts THEN e.session_id END) AS sessions_before
FROM churn c JOIN ev e ON e.user_id = c.user_id
GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN (song, artist) END) AS distinct_tracks,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE level = 'paid') AS paid_events
FROM play_log WHERE {_LISTENER} GROUP BY 1
"""

RETENTION_WEEKLY_COHORTS_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM play_log WHERE {_LISTENER} AND ts IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) // 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS active_users
FROM active a JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2, 3
"""

SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL
           AND artist IS NOT NULL AND session_id IS NOT NULL)
SELECT a.song AS from_song, a.artist AS from_artist, b.song AS to_song, b.artist AS to_artist,
       count(*) AS transitions
FROM p a JOIN p b ON a.session_id = b.session_id AND b.item_in_session = a.item_in_session + 1
GROUP BY 1, 2, 3, 4
"""

LATEST_USERS_SQL = f"""
SELECT user_id, m.first_name, m.last_name, m.gender, m.level, m.ts AS last_seen_ts
FROM (SELECT user_id, max({{'ts': ts, 'first_name': first_name, 'last_name': last_name,
                            'gender': gender, 'level': level}}) AS m
      FROM play_log WHERE {_LISTENER} AND ts IS NOT NULL GROUP BY 1)
"""
