"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of input tables (``play_log``, ``song_catalog``,
``log_lines``, ``song_files``, ``json_paths``, each ``<name>.parquet``; the
strict loads read a night's delivery, ``nightly_lines`` and ``nightly_songs``).
Jobs with side effects (loads, table writes, streams) do their work in a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``) and
return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import (
    approx, checks, deliveries, erasure, exports, graphs, lateness, listeners, models, pipeline, playback, quality, recommend, reports,
    star, typed,
)
from encore.plans.warehouse import Warehouse
from encore.session import shared_work_dir
from encore.sources import json_load
from encore.sources.tables import play_log, read_table, song_catalog
from encore.streaming import jobs as streams


# Star builders ---------------------------------------------------------------

def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play facts: NextSong events matched exactly to raw catalog rows."""
    return star.fact_songplays(play_log(spark, data_dir), song_catalog(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: distinct listener rows, each with its latest level."""
    return star.dim_users(play_log(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension: distinct raw catalog song rows."""
    return star.dim_songs(song_catalog(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension: distinct raw catalog artist rows."""
    return star.dim_artists(song_catalog(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: one calendar row per distinct event ts (millisecond grain)."""
    return star.dim_time(play_log(spark, data_dir))


def _star_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.build_star(play_log(spark, data_dir), song_catalog(spark, data_dir))


# Constraint reports over the star rows (not stored) ---------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every declared NOT NULL star column."""
    return checks.check_not_null(_star_rows(spark, data_dir))


def check_varchar_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings longer than their declared width in UTF-8 bytes, per column."""
    return checks.check_varchar_width(_star_rows(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values occurring more than once in a star table."""
    return checks.check_unique_keys(_star_rows(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a row in the referenced dimension."""
    return checks.check_foreign_keys(_star_rows(spark, data_dir))


# Song-play reports ------------------------------------------------------------

def _ev_so(spark: SparkSession, data_dir: str):
    return play_log(spark, data_dir), song_catalog(spark, data_dir)


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per hour of day."""
    return reports.plays_by_hour(*_ev_so(spark, data_dir))


def plays_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening heat map: plays per weekday and hour."""
    return reports.plays_weekday_hour(*_ev_so(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played catalog songs."""
    return reports.top_songs(*_ev_so(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artists, with distinct listeners."""
    return reports.top_artists(*_ev_so(spark, data_dir))


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays and listeners per subscription level."""
    return reports.plays_by_level_daily(*_ev_so(spark, data_dir))


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per listener state."""
    return reports.plays_by_state(*_ev_so(spark, data_dir))


def top_songs_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played songs of each state."""
    return reports.top_songs_per_state(*_ev_so(spark, data_dir))


def artist_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays per artist against the month before."""
    return reports.artist_monthly_trend(*_ev_so(spark, data_dir))


def plays_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per day, month, year and overall in one rollup."""
    return reports.plays_rollup_calendar(*_ev_so(spark, data_dir))


def plays_cube_state_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by state and level with all subtotals."""
    return reports.plays_cube_state_level(*_ev_so(spark, data_dir))


def artist_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and artists per one-degree cell of artist coordinates."""
    return reports.artist_geo_cells(*_ev_so(spark, data_dir))


def listener_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and last play time per identified listener and song."""
    return reports.listener_song_counts(*_ev_so(spark, data_dir))


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of plays that find a catalog song."""
    return reports.match_rate_daily(*_ev_so(spark, data_dir))


def unmatched_tracks_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most played tracks missing from the catalog."""
    return reports.unmatched_tracks_top(*_ev_so(spark, data_dir))


def relaxed_match_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matched to the catalog ignoring case, outer blanks and tiny length drift."""
    return reports.relaxed_match_songplays(*_ev_so(spark, data_dir))


def plays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined with their user, song, artist and time rows."""
    rows = _star_rows(spark, data_dir)
    rows["songplays"] = rows["songplays"].drop("songplay_id")
    return reports.plays_enriched(rows)


# Listener behaviour -------------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active listeners with event and play counts."""
    return listeners.daily_active_users(play_log(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active and paying listeners."""
    return listeners.monthly_active_users(play_log(spark, data_dir))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of events ending in HTTP 404."""
    return listeners.error_rate_daily(play_log(spark, data_dir))


def user_agent_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and listeners per device platform."""
    return listeners.user_agent_platforms(play_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, plays and time span of each (session, user)."""
    return listeners.session_summary(play_log(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions rebuilt from a 30-minute inactivity gap."""
    return listeners.sessionize_by_gap(play_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged subscription level per listener."""
    return listeners.user_level_history(play_log(spark, data_dir))


def monthly_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrades and downgrades per month."""
    return listeners.monthly_upgrades(play_log(spark, data_dir))


def upgrade_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly upgrade funnel: upgrade-page viewers, submitters and conversion."""
    return listeners.upgrade_funnel_monthly(play_log(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who cancelled, when, and their listening before."""
    return listeners.churned_users(play_log(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity profile per listener."""
    return listeners.user_activity_summary(play_log(spark, data_dir))


def retention_weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first activity and their later weekly activity."""
    return listeners.retention_weekly_cohorts(play_log(spark, data_dir))


def track_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, dislikes and playlist additions per track that was playing."""
    return playback.track_feedback(read_table(spark, data_dir, "listener_log"))


def match_typed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs that hand-typed track names may mean, despite typing errors."""
    return typed.match_typed_tracks(read_table(spark, data_dir, "typed_plays"), song_catalog(spark, data_dir))


def import_typed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays typed in by hand as song plays, with the listener's level at the time."""
    plays = read_table(spark, data_dir, "typed_plays")
    return typed.import_typed_plays(plays, song_catalog(spark, data_dir), play_log(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of which track follows which within a session."""
    return listeners.song_transitions(play_log(spark, data_dir))


# Input quality ------------------------------------------------------------------

def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the staging events."""
    return quality.staging_profile(play_log(spark, data_dir))


def repeated_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging events delivered more than once, with copy counts."""
    return quality.repeated_events_report(play_log(spark, data_dir))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows failing each quality rule."""
    return quality.catalog_quality_report(song_catalog(spark, data_dir))


def release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-released tracks grouped under their several song ids."""
    return quality.release_groups(song_catalog(spark, data_dir))


def artists_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved row per artist id."""
    return quality.artists_conformed(song_catalog(spark, data_dir))


# Loads and stored tables (side effects go to a fresh folder) -------------------------

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, f"{shared_work_dir(spark)}/encore-{label}-{uuid.uuid4().hex[:12]}", new=True)


def _raw(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "json_paths"),
        read_table(spark, data_dir, "song_files"),
    )


def _nightly(spark: SparkSession, data_dir: str):
    return tuple(read_table(spark, data_dir, t) for t in ("nightly_lines", "json_paths", "nightly_songs"))


def validate_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usability of each path map for the 18-column staging events table."""
    return json_load.validate_json_paths(read_table(spark, data_dir, "json_paths"))


def song_files_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of the song documents and whether staging expects them."""
    return json_load.song_files_key_drift(read_table(spark, data_dir, "song_files"))


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the event log through map events_v1 into staging_events, read back.

    Fails as a whole, loading nothing, if any non-blank line is bad.
    """
    lines, json_paths, _ = _nightly(spark, data_dir)
    wh = _warehouse(spark, "load-events")
    wh.create_tables([schemas.STAGING_EVENTS])
    wh.append("staging_events", json_load.load_events(lines, json_paths, "events_v1"))
    return wh.read("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the song documents into staging_songs, read back."""
    _, _, docs = _nightly(spark, data_dir)
    wh = _warehouse(spark, "load-songs")
    wh.create_tables([schemas.STAGING_SONGS])
    wh.append("staging_songs", json_load.load_songs(docs))
    return wh.read("staging_songs")


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both staging loads, events then songs: (table_name, rows_appended)."""
    wh = _warehouse(spark, "load-staging")
    counts = pipeline.load_staging(wh, *_raw(spark, data_dir))
    return spark.createDataFrame(counts, "table_name string, rows_appended bigint")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star build from staged listener_log and nightly_songs: (table_name, rows_appended).

    Stops at the first table with a NOT NULL or width violation.
    """
    wh = _warehouse(spark, "build-star")
    wh.create_tables(list(schemas.STAGING_TABLES))
    wh.append("staging_events", read_table(spark, data_dir, "listener_log"))
    wh.append("staging_songs", json_load.load_songs(read_table(spark, data_dir, "nightly_songs")))
    counts = pipeline.build_star(wh)
    return spark.createDataFrame(counts, "table_name string, rows_appended bigint")


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly load, raw JSON to star schema: (table_name, row_count) of seven tables."""
    return pipeline.run_etl(_warehouse(spark, "run-etl"), *_raw(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the schema, then the whole load: (table_name, row_count)."""
    return pipeline.full_refresh(_warehouse(spark, "full-refresh"), *_raw(spark, data_dir))


def run_etl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load setting bad records and rows aside: (table_name, rows_loaded, rows_rejected)."""
    return pipeline.run_etl_quarantine(_warehouse(spark, "quarantine"), *_raw(spark, data_dir))


def load_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event log load that sets bad lines aside with reasons; returns the bad lines."""
    lines, json_paths, _ = _raw(spark, data_dir)
    bad = pipeline.load_events_quarantine(_warehouse(spark, "events-quarantine"), lines, json_paths)
    return bad.withColumn("line_no", F.col("line_no").cast("int"))


def load_songs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song document load that sets bad documents aside with reasons; returns them."""
    _, _, docs = _raw(spark, data_dir)
    return pipeline.load_songs_quarantine(_warehouse(spark, "songs-quarantine"), docs)


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-by-file event load with a ledger; a rerun skips recorded files."""
    lines, json_paths, _ = _raw(spark, data_dir)
    wh = _warehouse(spark, "incremental")
    pipeline.incremental_file_load(wh, lines, json_paths)
    return pipeline.incremental_file_load(wh, lines, json_paths)


def incremental_star_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema brought up to date with each quarter's delivery; the song plays at the end.

    The last delivery is applied twice, which changes nothing.
    """
    lines, json_paths, docs = _nightly(spark, data_dir)
    wh = _warehouse(spark, "deliveries")
    wh.create_tables(list(schemas.ALL_TABLES))
    last = None
    for day, received in deliveries.deliveries("quarter", lines, docs):
        last = (lines.where(received), json_paths, docs.where(received), f"received-{day}")
        deliveries.apply_delivery(wh, *last)
    if last:
        deliveries.apply_delivery(wh, *last)
    return wh.read("songplays")


def check_keys_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly deliveries appended to the star schema: declared keys that became repeated, and when."""
    lines, json_paths, docs = _nightly(spark, data_dir)
    wh = _warehouse(spark, "delivery-keys")
    wh.create_tables([schemas.KEY_COUNTS])
    for day, received in deliveries.deliveries("month", lines, docs):
        deliveries.append_delivery(wh, lines.where(received), json_paths, docs.where(received), day)
    return deliveries.repeated_keys(wh)


def forget_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who cancelled, erased from all loaded tables: rows removed and left per table."""
    wh = _warehouse(spark, "forget")
    wh.create_tables(list(schemas.STAGING_TABLES))
    wh.append("staging_events", read_table(spark, data_dir, "listener_log"))
    wh.append("staging_songs", json_load.load_songs(read_table(spark, data_dir, "nightly_songs")))
    pipeline.build_star(wh)
    return erasure.forget_listeners(wh)


def retract_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone logs received from 2019 on, taken back out of all loaded tables: rows per table."""
    lines, json_paths, docs = _nightly(spark, data_dir)
    wh = _warehouse(spark, "retract")
    pipeline.run_etl(wh, lines, json_paths, docs)
    faulty = lines.where((F.col("source") == "phone") & (F.col("received_at") >= 1546300800000))
    return erasure.retract_events(wh, json_load.load_events(faulty, json_paths), "phone-2019")


def identity_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts appended in two batches split at 2018-12-01 UTC, ids continuing."""
    return exports.identity_append(_warehouse(spark, "identity"), *_ev_so(spark, data_dir))


def bucketed_star_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays and time stored in buckets on their timestamp keys; songplays read back.

    There are as many buckets as shuffle partitions, so their size follows the session's settings.
    """
    location = f"{shared_work_dir(spark)}/encore-buckets-{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    songplays, _ = exports.bucketed_star_write(spark, *_ev_so(spark, data_dir), location, buckets)
    return songplays.select(*schemas.SONGPLAYS.columns)


def songplays_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts written to Parquet folders per play year and month: rows per folder."""
    path = f"{shared_work_dir(spark)}/encore-export-{uuid.uuid4().hex[:12]}/songplays"
    return exports.songplays_partitioned_export(
        star.songplay_rows(*_ev_so(spark, data_dir)), path
    )


def users_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users table kept by monthly merges of new events, newest event winning."""
    return exports.users_latest_upsert(_warehouse(spark, "users-upsert"), play_log(spark, data_dir))


# Streams over the input folder ---------------------------------------------------------

def _stream_paths(spark: SparkSession, label: str):
    root = f"{shared_work_dir(spark)}/encore-{label}-{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, f"{root}/warehouse", new=True), f"{root}/checkpoint"


def stream_plays_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly events and plays, counted continuously from the event stream."""
    wh, ckpt = _stream_paths(spark, "stream-hourly")
    return streams.stream_plays_hourly(spark, data_dir, wh, ckpt)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event of the stream passed on exactly once."""
    wh, ckpt = _stream_paths(spark, "stream-dedup")
    return streams.stream_dedup_events(spark, data_dir, wh, ckpt)


def stream_songplays_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play facts appended continuously as events arrive."""
    wh, ckpt = _stream_paths(spark, "stream-songplays")
    return streams.stream_songplays_append(
        spark, data_dir, song_catalog(spark, data_dir), wh, ckpt
    )


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row-per-listener users table maintained from the event stream."""
    wh, ckpt = _stream_paths(spark, "stream-users")
    return streams.stream_users_upsert(spark, data_dir, wh, ckpt)


def stream_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving log lines split into staging rows and quarantined lines."""
    wh, ckpt = _stream_paths(spark, "stream-quarantine")
    return streams.stream_quarantine_lines(
        spark, data_dir, read_table(spark, data_dir, "json_paths"), wh, ckpt
    ).withColumn("line_no", F.col("line_no").cast("int"))


def stream_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions closed in event time after 30 idle minutes."""
    wh, ckpt = _stream_paths(spark, "stream-sessions")
    return streams.stream_session_activity(spark, data_dir, wh, ckpt)


# Approximate, graph and similarity jobs -----------------------------------------------

def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily distinct listeners (HyperLogLog)."""
    return approx.approx_daily_listeners(play_log(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least 1% of all song plays."""
    return approx.approx_top_songs(*_ev_so(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate track-length percentiles per level."""
    return approx.approx_length_quantiles(play_log(spark, data_dir))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and estimated distinct listeners per song."""
    return approx.approx_listeners_per_song(*_ev_so(spark, data_dir))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists in the graph of what listeners play next."""
    return graphs.artist_pagerank(play_log(spark, data_dir))


def song_similarity_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song pairs with strongly overlapping listener sets (MinHash LSH, verified)."""
    return graphs.song_similarity(*_ev_so(spark, data_dir))


# Models and arrival lateness ------------------------------------------------------------

def level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-level scores of held-out listeners from a model trained on the others."""
    return models.level_classifier(play_log(spark, data_dir))


def listener_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener segments by k-means over activity features."""
    return models.listener_segments(play_log(spark, data_dir))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores from activity before a cutoff, with the outcome after it."""
    return models.churn_model(play_log(spark, data_dir))


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and source: events, late ones and how long they took to arrive."""
    lines, json_paths, _ = _nightly(spark, data_dir)
    return lateness.late_events_report(json_load.checked_event_lines(lines, json_paths))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often listeners skip each track before it ends."""
    return playback.track_skip_rates(play_log(spark, data_dir))


def concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners whose account plays in several sessions at once."""
    return playback.concurrent_streams(read_table(spark, data_dir, "listener_log"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines blank, rejected and staged, and the plays and facts they gave."""
    return quality.load_reconciliation(*_raw(spark, data_dir))


def publish_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly load published by table name: each column's type and filled rows, as a second session reads them."""
    wh = _warehouse(spark, "publish")
    pipeline.run_etl(wh, *_nightly(spark, data_dir))
    wh.publish(pipeline.ALL_NAMES)
    other, rows = spark.newSession(), []
    for name in pipeline.ALL_NAMES:
        table = other.sql(f"SELECT * FROM `{name}`")
        filled = table.agg(*[F.count(c).alias(c) for c in table.columns]).first()
        rows += [(name, k, c, kind, filled[c]) for k, (c, kind) in enumerate(table.dtypes, 1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, filled bigint"
    )


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed catalog songs per listener from implicit-feedback ALS."""
    return recommend.song_recommendations(*_ev_so(spark, data_dir))
