"""The nightly load: raw JSON into staging, staging into the star schema.

Every step appends to a :class:`~encore.plans.warehouse.Warehouse` through a
commit, so a failed or killed step leaves no visible rows. Steps can carry a
``run_id``: a restarted run with the same id skips the steps it already
committed and redoes the rest, so it neither loses nor repeats rows.

Strict jobs (``load_staging``, ``build_star``, ``run_etl``) stop at the first
bad JSON record or constraint-breaking table, keeping what earlier steps
committed, as a plain sequence of warehouse statements would. The quarantine
variant sets bad records and rows aside in reject tables instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.constraints import row_violations, violation_counts
from encore.operators.identity import with_dense_identity
from encore.plans import star
from encore.plans.warehouse import Warehouse
from encore.schemas import (
    ALL_TABLES, EVENTS_QUARANTINE, FILE_LEDGER, SONGS_QUARANTINE, STAGING_REJECTS, STAGING_TABLES, STAR_TABLES,
    TableSpec,
)
from encore.sources import json_load

ALL_NAMES = [s.name for s in ALL_TABLES]


class StarConstraintError(RuntimeError):
    """Rows bound for a star table break a NOT NULL or width rule."""


def _tag(run_id: str | None, step: str) -> str | None:
    return None if run_id is None else f"{run_id}:{step}"


# Staging -------------------------------------------------------------------------

def load_staging(
    wh: Warehouse,
    log_lines: DataFrame,
    json_paths: DataFrame,
    song_docs: DataFrame,
    map_name: str = "events_v1",
    run_id: str | None = None,
) -> list[tuple[str, int]]:
    """Append the event log, then the song documents, to the staging tables.

    A failing event load appends nothing and the song load does not run; a
    failing song load keeps the event rows.
    """
    wh.create_tables(list(STAGING_TABLES))
    events = json_load.load_events(log_lines, json_paths, map_name)
    n_events = wh.append("staging_events", events, _tag(run_id, "staging_events"))
    songs = json_load.load_songs(song_docs)
    n_songs = wh.append("staging_songs", songs, _tag(run_id, "staging_songs"))
    return [("staging_events", n_events), ("staging_songs", n_songs)]


# Star schema ---------------------------------------------------------------------

def _star_rows(
    name: str, events: DataFrame, songs: DataFrame, first_id: int, dense_ids: bool = False
) -> DataFrame:
    if name == "songplays":
        if dense_ids:
            rows = star.songplay_rows(events, songs)
            return with_dense_identity(rows, "songplay_id", first_id, order=star.FACT_COLUMNS)
        return star.fact_songplays(events, songs, first_id)
    builders = {
        "users": lambda: star.dim_users(events),
        "songs": lambda: star.dim_songs(songs),
        "artists": lambda: star.dim_artists(songs),
        "time": lambda: star.dim_time(events),
    }
    return builders[name]()


def build_star(wh: Warehouse, run_id: str | None = None, dense_ids: bool = False) -> list[tuple[str, int]]:
    """Append songplays, users, songs, artists and time from the staging tables.

    Each table's rows are written as an uncommitted batch, checked for NULLs
    in NOT NULL columns and over-wide strings (one aggregate over the written
    batch), and committed only when clean. The first violating table raises
    :class:`StarConstraintError`; earlier tables keep their rows.

    With ``dense_ids`` the fact's ids run without gaps from the next free id,
    in the order of the fact columns (NULLs first), at the cost of one range
    shuffle of the fact; otherwise they are unique but not dense.
    """
    wh.create_tables(list(STAR_TABLES))
    events = wh.read("staging_events")
    songs = wh.read("staging_songs")
    appended = []
    for spec in STAR_TABLES:
        tag = _tag(run_id, spec.name)
        if tag is not None and wh.committed(tag):
            appended.append((spec.name, wh.committed_rows(tag, spec.name)))
            continue
        first_id = wh.next_id("songplays") if spec.name == "songplays" else 0
        rows = _star_rows(spec.name, events, songs, first_id, dense_ids)
        id_column = "songplay_id" if spec.name == "songplays" else None
        entry = wh.write_batch(spec.name, rows, id_column)
        written = wh.spark.read.parquet(entry.batch)
        broken = [
            r for r in violation_counts(written, spec.not_null, spec.widths).collect() if r["violations"] > 0
        ]
        if broken:
            detail = ", ".join(f"{r['check']} {r['column_name']}: {r['violations']}" for r in broken)
            raise StarConstraintError(f"{spec.name}: {detail}")
        wh.commit([entry], tag)
        appended.append((spec.name, entry.rows))
    return appended


def run_etl(
    wh: Warehouse,
    log_lines: DataFrame,
    json_paths: DataFrame,
    song_docs: DataFrame,
    map_name: str = "events_v1",
    run_id: str | None = None,
    dense_ids: bool = False,
) -> DataFrame:
    """Raw JSON -> staging -> star schema; returns (table_name, row_count) of all seven tables.

    Nothing is truncated: a second run on the same input doubles staging.
    With ``run_id``, a restart after a stop finishes the same run exactly once.
    """
    load_staging(wh, log_lines, json_paths, song_docs, map_name, run_id)
    build_star(wh, run_id, dense_ids)
    return wh.table_sizes(ALL_NAMES)


def run_etl_from_folders(wh: Warehouse, log_dir: str, song_dir: str, path_document: str) -> DataFrame:
    """The whole load from where the raw files lie, at any folder depth; returns all table sizes."""
    return run_etl(
        wh,
        json_load.read_event_logs(wh.spark, log_dir),
        json_load.read_path_document(wh.spark, path_document),
        json_load.read_song_files(wh.spark, song_dir),
    )


def reset_schema(wh: Warehouse) -> None:
    """Drop and recreate the seven tables, empty."""
    wh.reset(list(ALL_TABLES))


def full_refresh(
    wh: Warehouse,
    log_lines: DataFrame,
    json_paths: DataFrame,
    song_docs: DataFrame,
    map_name: str = "events_v1",
) -> DataFrame:
    """Reset the schema, then run the whole load: the result never depends on earlier runs."""
    reset_schema(wh)
    return run_etl(wh, log_lines, json_paths, song_docs, map_name)


# Quarantine ------------------------------------------------------------------------

def star_rejects_spec(spec: TableSpec) -> TableSpec:
    """Reject table of a star table: its columns plus the broken rules."""
    fields = list(spec.schema.fields) + [T.StructField("violations", T.ArrayType(T.StringType()))]
    return TableSpec(f"{spec.name}_rejects", T.StructType(fields))


def run_etl_quarantine(
    wh: Warehouse,
    log_lines: DataFrame,
    json_paths: DataFrame,
    song_docs: DataFrame,
    map_name: str = "events_v1",
) -> DataFrame:
    """Whole load that sets bad records and constraint-breaking rows aside.

    Bad log lines and song documents go to ``staging_rejects`` with their
    file, line and raw text; star rows breaking a NOT NULL or width rule go to
    ``<table>_rejects``. Star rows are built from the staging rows accepted by
    this run. Returns (table_name, rows_loaded, rows_rejected) per table.
    """
    reject_specs = [STAGING_REJECTS] + [star_rejects_spec(s) for s in STAR_TABLES]
    wh.create_tables(list(ALL_TABLES) + reject_specs)
    spark = wh.spark

    paths = json_load.checked_paths(json_paths, map_name, json_load.STAGING_EVENTS.schema)
    ev = json_load.parse_event_lines(log_lines, paths).select(
        "*", F.lit("staging_events").alias("table_name"), F.col("line").alias("raw_text")
    )
    so = json_load.parse_song_documents(song_docs).select(
        "*", F.lit("staging_songs").alias("table_name"), F.lit(None).cast("int").alias("line_no"),
        F.col("body").alias("raw_text"),
    )
    # Each input is parsed once: accepted and rejected records leave in one write.
    ev_good, ev_bad = wh.write_split(ev, F.col("reason").isNull(), "staging_events", "staging_rejects", ("raw_text",))
    so_good, so_bad = wh.write_split(so, F.col("reason").isNull(), "staging_songs", "staging_rejects", ("raw_text",))
    wh.commit([ev_good, ev_bad, so_good, so_bad])

    loaded = {"staging_events": ev_good.rows, "staging_songs": so_good.rows}
    rejected = {"staging_events": ev_bad.rows, "staging_songs": so_bad.rows}

    def accepted(entry, schema):
        if entry.batch is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(entry.batch)

    events = accepted(ev_good, json_load.STAGING_EVENTS.schema)
    songs = accepted(so_good, json_load.STAGING_SONGS.schema)
    # The five star tables and their reject tables become visible together.
    star_entries = []
    for spec in STAR_TABLES:
        first_id = wh.next_id("songplays") if spec.name == "songplays" else 0
        rows = _star_rows(spec.name, events, songs, first_id)
        flagged = rows.withColumn("violations", row_violations(spec.not_null, spec.widths))
        id_column = "songplay_id" if spec.name == "songplays" else None
        good, bad = wh.write_split(
            flagged, F.size("violations") == 0, spec.name, f"{spec.name}_rejects", id_column=id_column
        )
        star_entries += [good, bad]
        loaded[spec.name], rejected[spec.name] = good.rows, bad.rows
    wh.commit(star_entries)

    rows = [(n, int(loaded[n]), int(rejected[n])) for n in ALL_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_events_quarantine(
    wh: Warehouse, log_lines: DataFrame, json_paths: DataFrame, map_name: str = "events_v1"
) -> DataFrame:
    """Append good log lines to staging_events and bad ones, with reasons, to events_quarantine."""
    wh.create_tables([json_load.STAGING_EVENTS, EVENTS_QUARANTINE])
    paths = json_load.checked_paths(json_paths, map_name, json_load.STAGING_EVENTS.schema)
    parsed = json_load.parse_event_lines(log_lines, paths)
    wh.commit(list(wh.write_split(parsed, F.col("reason").isNull(), "staging_events", "events_quarantine", ("line",))))
    return wh.read("events_quarantine")


def quarantine_log_folder(
    wh: Warehouse, log_dir: str, json_paths: DataFrame, map_name: str = "events_v1"
) -> DataFrame:
    """Load a folder of event logs, setting bad lines aside; returns them with their file, its path
    being relative to the folder, and their line number in it."""
    lines = json_load.read_event_logs(wh.spark, log_dir)
    folder = log_dir.rstrip("/").split(":", 1)[-1].lstrip("/")
    within = F.substring_index("file_path", f"/{folder}/", -1)
    return load_events_quarantine(wh, lines.withColumn("file_path", within), json_paths, map_name)


def load_songs_quarantine(wh: Warehouse, song_docs: DataFrame) -> DataFrame:
    """Append good song documents to staging_songs and bad ones, with reasons, to songs_quarantine."""
    wh.create_tables([json_load.STAGING_SONGS, SONGS_QUARANTINE])
    parsed = json_load.parse_song_documents(song_docs)
    wh.commit(list(wh.write_split(parsed, F.col("reason").isNull(), "staging_songs", "songs_quarantine", ("body",))))
    return wh.read("songs_quarantine")


# File-by-file loading ----------------------------------------------------------------

def incremental_file_load(
    wh: Warehouse,
    log_lines: DataFrame,
    json_paths: DataFrame,
    map_name: str = "events_v1",
    files_per_run: int | None = None,
) -> DataFrame:
    """Load each not-yet-recorded log file whole, or reject it whole, exactly once.

    Files already in ``file_ledger`` are skipped. Every new file is judged in
    one distributed pass: a file with any line the strict load refuses is
    rejected, the others are appended. The staging rows and the ledger rows
    are committed together, so a stop at any point loses or repeats no file.
    With ``files_per_run`` a call takes only that many new files, in path
    order (``files_per_run=1`` loads one file per call). Returns the ledger.
    """
    wh.create_tables([json_load.STAGING_EVENTS, FILE_LEDGER])
    paths = json_load.checked_paths(json_paths, map_name, json_load.STAGING_EVENTS.schema)
    spark = wh.spark
    done = wh.read("file_ledger").select("file_path")
    new_lines = log_lines.join(done, "file_path", "left_anti")
    if files_per_run is not None:
        chosen = new_lines.select("file_path").distinct().orderBy("file_path").limit(files_per_run)
        new_lines = new_lines.join(chosen, "file_path", "left_semi")
    # Parse once into a scratch table in the warehouse folder; the per-file
    # verdicts and the accepted rows are both read from it.
    scratch = f"{wh.root}/_scratch/lines-{uuid.uuid4().hex}"
    json_load.parse_event_lines(new_lines, paths).write.parquet(scratch)
    parsed = spark.read.parquet(scratch)
    files = new_lines.select("file_path").distinct()
    verdicts = parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    )
    rejected = F.coalesce("bad", F.lit(0)) > 0
    per_file = files.join(verdicts, "file_path", "left").select(
        "file_path",
        F.when(rejected, "rejected").otherwise("loaded").alias("status"),
        F.when(rejected, F.lit(0)).otherwise(F.coalesce("lines", F.lit(0))).cast("bigint").alias("rows"),
    )
    ledger_entry = wh.write_batch("file_ledger", per_file)
    loaded_files = spark.read.parquet(ledger_entry.batch).where(F.col("status") == "loaded").select("file_path")
    good = parsed.join(loaded_files, "file_path", "left_semi").select(*json_load.STAGING_EVENTS.columns)
    wh.commit([wh.write_batch("staging_events", good), ledger_entry])
    return wh.read("file_ledger")
