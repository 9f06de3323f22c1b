"""Reports over song plays: when, where and what listeners play.

Every report starts from the (play, matching catalog row) pairs of the fact
table, so repeats count exactly as the star schema counts them. Aggregations
are grouped counts with map-side partial aggregation; top-k lists use Spark's
take-ordered plan (a per-partition top-k merged once), never a global sort of
all rows; per-group rankings rank pre-aggregated rows, not raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import calendar_parts, start_time, utc_date
from encore.functions.text import is_listener, state_of
from encore.plans.star import matched_plays


def fact_pairs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows with typed play columns and the matched catalog row's fields."""
    return matched_plays(events, songs).select(
        F.col("ev.user_id").alias("user_id"),
        F.col("ev.ts").alias("ts"),
        F.col("ev.level").alias("level"),
        F.col("so.song_id").alias("song_id"),
        F.col("so.artist_id").alias("artist_id"),
        F.col("ev.session_id").alias("session_id"),
        F.col("ev.location").alias("location"),
        F.col("so.artist_latitude").alias("artist_latitude"),
        F.col("so.artist_longitude").alias("artist_longitude"),
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    # `top` is already cut to k rows, so one window over it is cheap. Ties
    # are broken by key ascending, NULL keys last.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def plays_by_hour(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Song plays per hour of day (time-dimension hour of ts; NULL ts its own group)."""
    facts = fact_pairs(events, songs)
    hour = calendar_parts(start_time("ts"))["hour"]
    return facts.groupBy(hour.cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


def plays_weekday_hour(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Listening heat map: plays per (weekday Sunday 0, hour); NULL ts left out."""
    facts = fact_pairs(events, songs).where(F.col("ts").isNotNull())
    parts = calendar_parts(start_time("ts"))
    return facts.groupBy(
        parts["weekday"].cast("int").alias("weekday"), parts["hour"].cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"))


def top_songs(events: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played catalog songs: (rank, song_id, title, plays).

    The play log is read once; titles come from a per-song aggregate of the
    catalog joined to the k winners.
    """
    counts = fact_pairs(events, songs).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = counts.orderBy(F.desc("plays"), F.asc_nulls_last("song_id")).limit(k)
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    ranked = _ranked(top.join(titles, "song_id", "left"), [F.desc("plays"), F.asc_nulls_last("song_id")])
    return ranked.select("rank", "song_id", "title", "plays")


def top_artists(events: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artists: (rank, artist_id, name, plays, listeners)."""
    counts = fact_pairs(events, songs).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    top = counts.orderBy(F.desc("plays"), F.asc_nulls_last("artist_id")).limit(k)
    names = songs.groupBy("artist_id").agg(F.min("artist_name").alias("name"))
    ranked = _ranked(top.join(names, "artist_id", "left"), [F.desc("plays"), F.asc_nulls_last("artist_id")])
    return ranked.select("rank", "artist_id", "name", "plays", "listeners")


def plays_by_level_daily(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Daily plays and distinct listeners per subscription level (UTC dates)."""
    facts = fact_pairs(events, songs)
    return facts.groupBy(utc_date("ts").alias("play_date"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def plays_by_state(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and distinct listeners per listener state (text after the last ', ')."""
    facts = fact_pairs(events, songs)
    return facts.groupBy(state_of("location").alias("state")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def top_songs_per_state(events: DataFrame, songs: DataFrame, k: int = 3) -> DataFrame:
    """The k most played songs of each non-NULL state: (state, rank, song_id, plays).

    Ranking runs over (state, song) counts, so a state's window holds at most
    one row per catalog song, however many plays the state has.
    """
    facts = fact_pairs(events, songs).withColumn("state", state_of("location"))
    counts = (
        facts.where(F.col("state").isNotNull())
        .groupBy("state", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("state").orderBy(F.desc("plays"), F.asc_nulls_last("song_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("state", "rank", "song_id", "plays")
    )


def artist_monthly_trend(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per artist and month with the previous calendar month's plays and the change.

    The previous month comes from a window over the artist's monthly rows
    (one row per month, however many plays), so the log is read once.
    """
    facts = fact_pairs(events, songs).where(F.col("ts").isNotNull())
    parts = calendar_parts(start_time("ts"))
    monthly = facts.groupBy(
        "artist_id", parts["year"].cast("int").alias("year"), parts["month"].cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("plays"))
    m_idx = F.col("year") * 12 + F.col("month")
    by_month = Window.partitionBy("artist_id").orderBy(m_idx)
    prev_plays = F.when(F.lag(m_idx).over(by_month) == m_idx - 1, F.lag("plays").over(by_month)).otherwise(0)
    return monthly.select(
        "artist_id", "year", "month", "plays", prev_plays.cast("bigint").alias("prev_plays")
    ).withColumn("change", (F.col("plays") - F.col("prev_plays")).cast("bigint"))


def plays_rollup_calendar(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per day, month, year and in total, in one rollup."""
    facts = fact_pairs(events, songs)
    parts = calendar_parts(start_time("ts"))
    rolled = (
        facts.select(
            parts["year"].cast("int").alias("year"),
            parts["month"].cast("int").alias("month"),
            parts["day"].cast("int").alias("day"),
        )
        .rollup("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("plays"), F.grouping_id().alias("gid"))
    )
    grain = (
        F.when(F.col("gid") == 0, "day")
        .when(F.col("gid") == 1, "month")
        .when(F.col("gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(grain.alias("grain"), "year", "month", "day", "plays")


def plays_cube_state_level(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays by state and level with every subtotal (a cube)."""
    facts = fact_pairs(events, songs).select(state_of("location").alias("state"), "level")
    cubed = facts.cube("state", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.grouping("state").alias("g_state"),
        F.grouping("level").alias("g_level"),
    )
    return cubed.select(
        (F.col("g_state") == 0).alias("by_state"),
        (F.col("g_level") == 0).alias("by_level"),
        "state",
        "level",
        "plays",
    )


def artist_geo_cells(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and distinct artists per one-degree cell of the artist's coordinates."""
    facts = fact_pairs(events, songs).where(
        F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()
    )
    return facts.groupBy(
        F.floor("artist_latitude").cast("int").alias("cell_lat"),
        F.floor("artist_longitude").cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("artist_id").alias("artists"))


def listener_song_counts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Implicit feedback: plays and last play time per (identified listener, song)."""
    facts = fact_pairs(events, songs).where(is_listener("user_id"))
    return facts.groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max("ts").cast("bigint").alias("last_played_ts")
    )


def _catalog_keys(songs: DataFrame) -> DataFrame:
    """Distinct exact match keys of the catalog (NULL parts can never match)."""
    return (
        songs.select("title", "artist_name", "duration")
        .where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
        .distinct()
    )


def match_rate_daily(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Daily share of NextSong events with at least one exact catalog match."""
    ev = events.where(F.col("page") == "NextSong").alias("ev")
    keys = _catalog_keys(songs).withColumn("hit", F.lit(1)).alias("k")
    flagged = ev.join(
        keys,
        (F.col("ev.song") == F.col("k.title"))
        & (F.col("ev.artist") == F.col("k.artist_name"))
        & (F.col("ev.length") == F.col("k.duration")),
        "left",
    )
    daily = flagged.groupBy(utc_date(F.col("ev.ts")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), F.count("k.hit").alias("matched")
    )
    return daily.withColumn("match_rate", F.col("matched") / F.col("plays"))


def unmatched_tracks_top(events: DataFrame, songs: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (song, artist) pairs that find no catalog row."""
    ev = events.where(
        (F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull()
    ).alias("ev")
    keys = _catalog_keys(songs).alias("k")
    unmatched = ev.join(
        keys,
        (F.col("ev.song") == F.col("k.title"))
        & (F.col("ev.artist") == F.col("k.artist_name"))
        & (F.col("ev.length") == F.col("k.duration")),
        "left_anti",
    )
    counts = unmatched.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.desc("plays"), F.asc_nulls_last("song"), F.asc_nulls_last("artist")]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "song", "artist", "plays")


def relaxed_match_songplays(events: DataFrame, songs: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """(play, catalog row) pairs matching on case- and blank-insensitive text and
    a length tolerance, with ``exact`` marking pairs the strict rule also matches.

    The folded title and artist are equi-join keys, so Spark still hash- or
    broadcast-joins; the length tolerance is a filter on the joined pairs.
    """
    from encore.functions.text import fold_key

    ev = events.where(F.col("page") == "NextSong").select(
        "*", fold_key("song").alias("_song_k"), fold_key("artist").alias("_artist_k")
    ).alias("ev")
    so = songs.select(
        "*", fold_key("title").alias("_title_k"), fold_key("artist_name").alias("_name_k")
    ).alias("so")
    pairs = ev.join(
        so,
        (F.col("ev._song_k") == F.col("so._title_k"))
        & (F.col("ev._artist_k") == F.col("so._name_k"))
        & (F.abs(F.col("ev.length") - F.col("so.duration")) <= tolerance),
        "inner",
    )
    exact = (
        (F.col("ev.song") == F.col("so.title"))
        & (F.col("ev.artist") == F.col("so.artist_name"))
        & (F.col("ev.length") == F.col("so.duration"))
    )
    return pairs.select(
        F.col("ev.user_id").alias("user_id"),
        F.col("ev.ts").cast("string").alias("ts"),
        F.col("ev.level").alias("level"),
        F.col("so.song_id").alias("song_id"),
        F.col("so.artist_id").alias("artist_id"),
        F.col("ev.session_id").cast("string").alias("session_id"),
        F.col("ev.location").alias("location"),
        F.col("ev.user_agent").alias("user_agent"),
        F.coalesce(exact, F.lit(False)).alias("exact"),
    )


def plays_enriched(star: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with its user, song, artist and time rows (left joins).

    Repeated dimension keys multiply rows, as joins on the star schema do.
    """
    f = star["songplays"].alias("f")
    u = star["users"].alias("u")
    s = star["songs"].alias("s")
    a = star["artists"].alias("a")
    t = star["time"].withColumn("ts_text", F.col("ts_raw").cast("string")).alias("t")
    # Joins that add long texts or repeat rows come last, so that their rows are shuffled least.
    joined = (
        f.join(t, F.col("f.ts") == F.col("t.ts_text"), "left")
        .join(u, F.col("f.user_id") == F.col("u.user_id"), "left")
        .join(s, F.col("f.song_id") == F.col("s.song_id"), "left")
        .join(a, F.col("f.artist_id") == F.col("a.artist_id"), "left")
    )
    return joined.select(
        F.col("f.user_id").alias("user_id"),
        F.col("u.first_name").alias("first_name"),
        F.col("u.last_name").alias("last_name"),
        F.col("f.level").alias("level"),
        F.col("f.song_id").alias("song_id"),
        F.col("s.title").alias("title"),
        F.col("s.year").alias("year"),
        F.col("s.duration").alias("duration"),
        F.col("f.artist_id").alias("artist_id"),
        F.col("a.name").alias("artist_name"),
        F.col("a.location").alias("artist_location"),
        F.col("f.session_id").alias("session_id"),
        F.col("t.start_time").alias("start_time"),
        F.col("t.hour").alias("hour"),
        F.col("t.weekday").alias("weekday"),
    )


# The same results as SQL (DuckDB dialect) over play_log and song_catalog. Reports on matched
# plays read them from a view matched_plays, which holds the rows of star.matched_plays.

FACTS_CTE = """
WITH facts AS (
  SELECT *,
         make_timestamp((ts // 1000) * 1000000) AS t,
         CAST(make_timestamp(ts * 1000) AS DATE) AS utc_day,
         CASE WHEN strpos(location, ', ') > 0
              THEN list_last(string_split(location, ', ')) END AS state
  FROM matched_plays)
"""

PLAYS_BY_HOUR_SQL = FACTS_CTE + """
SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays FROM facts GROUP BY 1
"""

PLAYS_WEEKDAY_HOUR_SQL = FACTS_CTE + """
SELECT CAST(dayofweek(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays
FROM facts WHERE ts IS NOT NULL GROUP BY 1, 2
"""

TOP_SONGS_SQL = FACTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id,
       (SELECT min(title) FROM song_catalog c WHERE c.song_id = p.song_id) AS title, plays
FROM (SELECT song_id, count(*) AS plays FROM facts GROUP BY 1) p
ORDER BY plays DESC, song_id LIMIT 10
"""

TOP_ARTISTS_SQL = FACTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id,
       (SELECT min(artist_name) FROM song_catalog c WHERE c.artist_id = p.artist_id) AS name,
       plays, listeners
FROM (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM facts GROUP BY 1) p
ORDER BY plays DESC, artist_id LIMIT 10
"""

PLAYS_BY_LEVEL_DAILY_SQL = FACTS_CTE + """
SELECT utc_day AS play_date, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM facts GROUP BY 1, 2
"""

PLAYS_BY_STATE_SQL = FACTS_CTE + """
SELECT state, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY 1
"""

TOP_SONGS_PER_STATE_SQL = FACTS_CTE + """
SELECT state, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT state, song_id, plays,
         row_number() OVER (PARTITION BY state ORDER BY plays DESC, song_id) AS rank
  FROM (SELECT state, song_id, count(*) AS plays FROM facts
        WHERE state IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

ARTIST_MONTHLY_TREND_SQL = FACTS_CTE + """
, monthly AS (
  SELECT artist_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
         count(*) AS plays
  FROM facts WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.artist_id, m.year, m.month, m.plays, coalesce(p.plays, 0) AS prev_plays,
       m.plays - coalesce(p.plays, 0) AS change
FROM monthly m
LEFT JOIN monthly p
  ON p.artist_id IS NOT DISTINCT FROM m.artist_id
 AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

PLAYS_ROLLUP_CALENDAR_SQL = FACTS_CTE + """
SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'total' END AS grain,
       y AS year, m AS month, d AS day, count(*) AS plays
FROM (SELECT CAST(year(t) AS INTEGER) AS y, CAST(month(t) AS INTEGER) AS m,
             CAST(day(t) AS INTEGER) AS d FROM facts)
GROUP BY ROLLUP (y, m, d)
"""

PLAYS_CUBE_STATE_LEVEL_SQL = FACTS_CTE + """
SELECT grouping(state) = 0 AS by_state, grouping(level) = 0 AS by_level, state, level,
       count(*) AS plays
FROM facts GROUP BY CUBE (state, level)
"""

ARTIST_GEO_CELLS_SQL = FACTS_CTE + """
SELECT CAST(floor(artist_latitude) AS INTEGER) AS cell_lat,
       CAST(floor(artist_longitude) AS INTEGER) AS cell_lon,
       count(*) AS plays, count(DISTINCT artist_id) AS artists
FROM facts WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2
"""

LISTENER_SONG_COUNTS_SQL = FACTS_CTE + """
SELECT user_id, song_id, count(*) AS plays, max(ts) AS last_played_ts
FROM facts WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY 1, 2
"""

MATCH_RATE_DAILY_SQL = """
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM (SELECT CAST(make_timestamp(ev.ts * 1000) AS DATE) AS play_date,
             EXISTS (SELECT 1 FROM song_catalog so WHERE ev.song = so.title
                     AND ev.artist = so.artist_name AND ev.length = so.duration) AS hit
      FROM play_log ev WHERE ev.page = 'NextSong')
GROUP BY 1
"""

UNMATCHED_TRACKS_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song, artist) AS INTEGER) AS rank,
       song, artist, plays
FROM (SELECT song, artist, count(*) AS plays FROM play_log ev
      WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM song_catalog so WHERE ev.song = so.title
                        AND ev.artist = so.artist_name AND ev.length = so.duration)
      GROUP BY 1, 2)
ORDER BY plays DESC, song, artist LIMIT 20
"""

RELAXED_MATCH_SONGPLAYS_SQL = """
SELECT ev.user_id, CAST(ev.ts AS VARCHAR) AS ts, ev.level, so.song_id, so.artist_id,
       CAST(ev.session_id AS VARCHAR) AS session_id, ev.location, ev.user_agent,
       coalesce(ev.song = so.title AND ev.artist = so.artist_name AND ev.length = so.duration,
                false) AS exact
FROM play_log ev
JOIN song_catalog so
  ON lower(trim(ev.song, ' ')) = lower(trim(so.title, ' '))
 AND lower(trim(ev.artist, ' ')) = lower(trim(so.artist_name, ' '))
 AND abs(ev.length - so.duration) <= 0.001
WHERE ev.page = 'NextSong'
"""

PLAYS_ENRICHED_SQL = """
WITH f AS (
  SELECT ev.user_id, CAST(ev.ts AS VARCHAR) AS ts, ev.level, so.song_id, so.artist_id,
         CAST(ev.session_id AS VARCHAR) AS session_id
  FROM play_log ev JOIN song_catalog so
    ON ev.song = so.title AND ev.artist = so.artist_name AND ev.length = so.duration
  WHERE ev.page = 'NextSong'),
u AS (SELECT DISTINCT user_id, first_name, last_name, gender,
             first_value(level) OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST,
               level DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS level
      FROM play_log),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
             artist_latitude, artist_longitude FROM song_catalog),
t AS (SELECT ts AS ts_raw, make_timestamp((ts // 1000) * 1000000) AS start_time
      FROM (SELECT DISTINCT ts FROM play_log))
SELECT f.user_id, u.first_name, u.last_name, f.level, f.song_id, s.title, s.year, s.duration,
       f.artist_id, a.name AS artist_name, a.location AS artist_location, f.session_id,
       t.start_time, CAST(hour(t.start_time) AS INTEGER) AS hour,
       CAST(dayofweek(t.start_time) AS INTEGER) AS weekday
FROM f
LEFT JOIN u ON f.user_id = u.user_id
LEFT JOIN s ON f.song_id = s.song_id
LEFT JOIN a ON f.artist_id = a.artist_id
LEFT JOIN t ON f.ts = CAST(t.ts_raw AS VARCHAR)
"""
