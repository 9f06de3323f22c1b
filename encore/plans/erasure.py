"""Rows taken back out of the loaded tables: listeners who left, and faulty deliveries.

Both find the places of the rows to remove, have the warehouse write the files
that hold them again, and change all tables in one commit. The old files are
deleted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.plans import star
from encore.plans.warehouse import Entry, Warehouse
from encore.schemas import STAGING_EVENTS

CANCELLED = "Cancellation Confirmation"


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """user_id of every identified listener who cancelled the account."""
    return events.where((F.col("page") == CANCELLED) & (F.col("user_id") != "")).select("user_id").distinct()


def forget_listeners(wh: Warehouse, listeners: DataFrame | None = None) -> DataFrame:
    """Erase listeners from staging_events, songplays, users and time; rows removed and left of each.

    ``listeners`` has a column user_id; by default those who cancelled. Times
    that no remaining event has go too. All other rows stay as they are. Files
    with an erased row are deleted if this warehouse object wrote them, else
    listed in ``wh.obsolete``. A run that was stopped can be repeated.
    """
    events = wh.read("staging_events")
    gone = (cancelled_listeners(events) if listeners is None else listeners.select("user_id").distinct()).checkpoint()
    places = {name: wh.located(name).join(gone, "user_id", "left_semi") for name in ("staging_events", "songplays", "users")}
    left = events.join(gone, "user_id", "left_anti").select(F.col("ts").alias("ts_raw")).distinct()
    places["time"] = wh.located("time").join(left, "ts_raw", "left_anti")
    before = {name: wh.row_count(name) for name in places}
    _remove(wh, places)
    rows = [(name, n - wh.row_count(name), wh.row_count(name)) for name, n in before.items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def _copies(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Places of as many stored rows as ``rows`` has equal ones (NULLs being equal)."""
    columns = rows.columns
    wanted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).alias("w")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in columns]
    found = wh.located(name).alias("s").join(wanted, same).select("s.*", "w._n")
    newest_first = Window.partitionBy(*columns).orderBy(F.desc("_file"), F.desc("_row"))
    return found.withColumn("_k", F.row_number().over(newest_first)).where(F.col("_k") <= F.col("_n"))


def retract_events(wh: Warehouse, events: DataFrame, tag: str) -> DataFrame:
    """Take events back out of all tables, as if they had never been loaded.

    ``events`` are staging rows; of equal stored rows as many go as ``events``
    has. Their song plays go with them, and times that no other event has.
    Listeners get the level of their newest remaining event, or go. ``tag``
    names the retraction: doing it again changes nothing. Returns rows before,
    after and new for every table.
    """
    names = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
    before = {n: wh.row_count(n) for n in names}
    added = dict.fromkeys(names, 0)
    if not wh.committed(tag):
        events = events.select(*STAGING_EVENTS.columns).checkpoint()
        about = ["user_id", "first_name", "last_name", "gender", "ts", "level"]
        staged = _copies(wh, "staging_events", events).select("_file", "_row", *about).checkpoint()
        # What is left is told by values: rows needn't be matched by their places, which are long paths.
        stored_events = wh.read("staging_events").select(*about)
        times_left = stored_events.select("ts").exceptAll(staged.select("ts"))
        times = events.select(F.col("ts").alias("ts_raw")).subtract(times_left)

        touched = events.select(F.col("user_id").alias("_user")).distinct()
        same = F.col("user_id").eqNullSafe(F.col("_user"))
        left = stored_events.join(touched, same, "left_semi").exceptAll(staged.select(*about))
        users = star.dim_users(left).checkpoint()
        stored = wh.located("users").join(touched, same, "left_semi")
        as_now = [stored[c].eqNullSafe(users[c]) for c in users.columns]
        new_users = users.subtract(wh.read("users"))
        places = {
            "staging_events": staged.select("_file", "_row"),
            "songplays": _copies(wh, "songplays", star.songplay_rows(events, wh.read("staging_songs"))),
            "users": stored.join(users, as_now, "left_anti"),
            "time": wh.located("time").join(times, "ts_raw", "left_semi"),
        }
        added["users"] = _remove(wh, places, {"users": new_users}, tag)["users"].rows
    rows = [(n, before[n], wh.row_count(n), added[n]) for n in names]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_new bigint")


def _remove(
    wh: Warehouse, places: dict[str, DataFrame], add: dict[str, DataFrame] | None = None, tag: str | None = None
) -> dict[str, Entry]:
    """Take rows out of several tables and add others, in one commit; returns what was added."""
    entries, files = [], []
    for name, rows in places.items():
        changes, obsolete = wh.without(name, rows)
        entries += changes
        files += obsolete
    added = {name: wh.write_batch(name, rows) for name, rows in (add or {}).items()}
    if entries or added:
        wh.commit([*entries, *added.values()], tag)
    wh.delete_obsolete(files)
    return added
