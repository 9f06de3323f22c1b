"""How plays went on: skipped tracks, and accounts that play in several sessions at once.

Both need the next play of the same listener and session. Order is only established within a
day of a session; one summary row per day carries it across days, so no task sorts all events
of a busy account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.asof import with_latest
from encore.plans.star import plays

DAY_MS = 86_400_000
#: Lengths in seconds are cut off here, which keeps broken ones from overflowing.
LONGEST_S = 1e12


def _length_ms() -> Column:
    return F.floor(F.greatest(F.least("length", F.lit(LONGEST_S)), F.lit(-LONGEST_S))) * 1000


def with_next_ts(rows: DataFrame) -> DataFrame:
    """rows with next_ts: the least greater ts of the same session_id and user_id, NULL being a
    listener like any other; NULL where no later row exists."""
    key = ["session_id", "user_id"]
    rows = rows.withColumn("_day", F.floor(F.col("ts") / DAY_MS))
    later = Window.partitionBy(*key, "_day").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key, "_day").agg(F.min("ts").alias("_first"))
    days = days.select(
        F.col("session_id").alias("_session"), F.col("user_id").alias("_user"), F.col("_day").alias("_of"),
        F.lead("_first").over(Window.partitionBy(*key).orderBy("_day")).alias("_next_day"),
    )
    same = (
        F.col("session_id").eqNullSafe(F.col("_session")) & F.col("user_id").eqNullSafe(F.col("_user"))
        & (F.col("_day") == F.col("_of"))
    )
    out = rows.withColumn("_later", F.min("ts").over(later)).join(days, same)
    return out.withColumn("next_ts", F.coalesce("_later", "_next_day")).drop(
        "_day", "_later", "_session", "_user", "_of", "_next_day"
    )


def track_skip_rates(events: DataFrame) -> DataFrame:
    """Per track: plays that another play followed, and how many of them were cut short by it.

    The last play of a session counts for nothing, as nobody knows how it ended.
    """
    known = ["artist", "song", "length", "session_id", "ts"]
    played = plays(events).select(*known, "user_id").dropna(subset=known).distinct()
    ended = with_next_ts(played).where("next_ts IS NOT NULL")
    skipped = F.col("next_ts") - F.col("ts") < _length_ms()
    return ended.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(skipped).alias("skips")
    ).withColumn("skip_rate", F.col("skips") / F.col("plays"))


def concurrent_streams(events: DataFrame) -> DataFrame:
    """Listeners with plays sounding in two or more sessions at one moment: the greatest number
    of such sessions and when it was first reached.

    A play sounds for its length in whole seconds, or until the session's next play. Starts
    and ends are summed per moment, then added up within each day of a listener.
    """
    played = (
        plays(events).where("user_id != '' AND session_id IS NOT NULL AND ts IS NOT NULL AND length IS NOT NULL")
        .groupBy("user_id", "session_id", "ts").agg(F.max(_length_ms()).alias("ms"))
    )
    ends = F.least(F.col("ts") + F.col("ms"), F.col("next_ts"))
    heard = with_next_ts(played).withColumn("end", ends).where("end > ts")
    moves = heard.select("user_id", F.inline(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("move")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("move")),
    )))
    moves = moves.groupBy("user_id", "at").agg(F.sum("move").alias("move")).withColumn("day", F.floor(F.col("at") / DAY_MS))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moves.groupBy("user_id", "day").agg(F.sum("move").alias("total"))
    days = days.select("user_id", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("user_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sounding = moves.withColumn("open", F.sum("move").over(within)).join(days, ["user_id", "day"])
    peak = F.max(F.struct((F.col("open") + F.col("before")).alias("n"), (-F.col("at")).alias("minus_at")))
    return sounding.groupBy("user_id").agg(peak.alias("peak")).where("peak.n >= 2").select(
        "user_id", F.col("peak.n").alias("peak_sessions"), (-F.col("peak.minus_at")).alias("peak_at")
    )


#: Pages of feedback, and the column that counts them.
FEEDBACK = {"Thumbs Up": "likes", "Thumbs Down": "dislikes", "Add to Playlist": "playlist_adds"}


def track_feedback(events: DataFrame) -> DataFrame:
    """Per track its plays, and the likes, dislikes and playlist additions while it played.

    Feedback doesn't name its track: it belongs to the newest play of its listener and session.
    Of plays at one moment the first by artist and song counts, NULL last. Feedback without a
    play counts for a track without names.
    """
    known = ["artist", "song", "user_id", "session_id", "ts", "page"]
    events = events.distinct().select(*known)
    played = plays(events)
    track = F.struct(F.col("artist").isNull().alias("no_artist"), "artist", F.col("song").isNull().alias("no_song"), "song")
    at = played.groupBy("user_id", "session_id", "ts").agg(F.min(track).alias("track"))
    said = with_latest(events.where(F.col("page").isin(*FEEDBACK)), at, ["user_id", "session_id"], "ts", "track")
    zero = F.lit(0).cast("bigint")
    counted = played.select("artist", "song", F.lit(1).cast("bigint").alias("plays"), *[zero.alias(c) for c in FEEDBACK.values()])
    given = said.select(
        "track.artist", "track.song", zero.alias("plays"),
        *[(F.col("page") == page).cast("bigint").alias(c) for page, c in FEEDBACK.items()],
    )
    sums = [F.sum(c).alias(c) for c in ("plays", *FEEDBACK.values())]
    return counted.unionByName(given).groupBy("artist", "song").agg(*sums)
