"""The star schema kept up to date delivery by delivery.

:func:`apply_delivery` joins only what a delivery changes: its plays with all
songs, and earlier plays with its songs. Listeners are kept in buckets by a hash
of their id, and only the buckets with new events are written again. After each
delivery the tables equal a build from everything received so far, while stored
plays keep their ids.

:func:`append_delivery` appends a delivery's own star rows instead, as the nightly
load does, and keeps a count per declared key, so that keys repeated by a delivery
are found without counting the stored rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import utc_instant
from encore.operators.constraints import orphan_keys, violation_counts
from encore.operators.identity import with_identity
from encore.plans import pipeline, star
from encore.plans.pipeline import StarConstraintError
from encore.plans.warehouse import Entry, Warehouse
from encore.schemas import (
    ALL_TABLES, FACT_REFERENCES, KEY_COUNTS, KEY_FINDINGS, LISTENER_GROUPS, SPECS, STAGING_TABLES, STAR_TABLES,
)
from encore.sources import json_load

#: Buckets of listeners and of keys. More of them let a small delivery rewrite less.
BUCKETS = 16


def deliveries(unit: str, *received: DataFrame) -> Iterator[tuple[date, Column]]:
    """First day and condition on received_at of every UTC ``unit`` in which rows arrived, oldest first."""
    period = F.date_trunc(unit, utc_instant("received_at")).cast("date")
    starts = received[0].select(period.alias("p"))
    for other in received[1:]:
        starts = starts.union(other.select(period.alias("p")))
    for row in sorted(starts.distinct().collect()):
        yield row.p, period == F.lit(row.p)


def _bucket(*key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


def _stored_buckets(wh: Warehouse, name: str, rows: DataFrame, bucket: Column) -> DataFrame:
    """Stored rows of the buckets that ``rows`` fall into."""
    stored = wh.buckets(name)
    hit = [stored[r.b] for r in rows.select(bucket.cast("int").alias("b")).distinct().collect() if r.b in stored]
    schema = wh.schema(name)
    return wh.spark.read.schema(schema).parquet(*hit) if hit else wh.spark.createDataFrame([], schema)


def _merge_listeners(wh: Warehouse, events: DataFrame, buckets: int) -> list[Entry]:
    """Users and their newest events, with those of a delivery; touched buckets only."""
    bucket = _bucket("user_id", buckets=buckets)
    new = star.listener_groups(events)
    known = _stored_buckets(wh, "listener_groups", events, bucket).unionByName(new)
    merged = known.groupBy("user_id", "first_name", "last_name", "gender").agg(
        F.max(F.struct("ts_null", "ts", "level")).alias("latest")
    )
    entries = wh.replace_buckets("listener_groups", merged.select("*", "latest.*"), bucket)
    written = [e.batch for e in entries if e.action == "append"]
    if not written:
        return entries
    groups = wh.spark.read.schema(LISTENER_GROUPS.schema).parquet(*written)
    return entries + wh.replace_buckets("users", star.users_of_groups(groups), bucket)


def _check(wh: Warehouse, entries: list[Entry]) -> None:
    """Raise if rows bound for a star table break a NOT NULL or width rule."""
    for spec in STAR_TABLES:
        batches = [e.batch for e in entries if e.table_name == spec.name and e.action == "append"]
        if not batches:
            continue
        rows = wh.spark.read.schema(spec.schema).parquet(*batches)
        broken = violation_counts(rows, spec.not_null, spec.widths).where("violations > 0").collect()
        if broken:
            detail = ", ".join(f"{r['check']} {r['column_name']}: {r['violations']}" for r in broken)
            raise StarConstraintError(f"{spec.name}: {detail}")


def apply_delivery(
    wh: Warehouse,
    log_lines: DataFrame,
    json_paths: DataFrame,
    song_docs: DataFrame,
    delivery: str,
    map_name: str = "events_v1",
    buckets: int = BUCKETS,
) -> bool:
    """Load one delivery and bring all star tables up to date, in one commit.

    ``delivery`` names it; a delivery already applied changes nothing and gives
    False. A bad record, or a row that breaks a rule of its table, fails the
    delivery as a whole. A warehouse is filled either by this function or by
    the appending loads, and always with the same number of ``buckets``.
    """
    if wh.committed(delivery):
        return False
    wh.create_tables([*ALL_TABLES, LISTENER_GROUPS])
    old_events, old_songs = wh.read("staging_events"), wh.read("staging_songs")
    loaded = [
        wh.write_batch("staging_events", json_load.load_events(log_lines, json_paths, map_name)),
        wh.write_batch("staging_songs", json_load.load_songs(song_docs)),
    ]
    events, songs = (wh.batch_rows(e) for e in loaded)

    plays = star.songplay_rows(events, old_songs.unionByName(songs))
    if loaded[1].rows:
        plays = plays.unionByName(star.songplay_rows(old_events, songs))
    entries = [wh.write_batch("songplays", with_identity(plays, "songplay_id", wh.next_id("songplays")), "songplay_id")]
    if loaded[1].rows:
        entries.append(wh.write_batch("songs", star.dim_songs(songs).subtract(wh.read("songs"))))
        entries.append(wh.write_batch("artists", star.dim_artists(songs).subtract(wh.read("artists"))))
    if loaded[0].rows:
        new_times = events.select("ts").subtract(wh.read("time").select("ts_raw"))
        entries.append(wh.write_batch("time", star.time_rows(new_times)))
        entries += _merge_listeners(wh, events, buckets)
    _check(wh, entries)
    wh.commit(loaded + entries, delivery)
    return True


# Key checks that follow the new rows ---------------------------------------------------

def _key_rows(rows: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, row_count) of the declared keys in some rows of the star tables."""
    parts = []
    for name, df in rows.items():
        for key in SPECS[name].key:
            own = df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key_value"))
            parts.append(own.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _references(songplays: DataFrame) -> DataFrame:
    """(table_name, key_value) of every dimension row that song plays refer to."""
    tables = [table for _, table, _ in FACT_REFERENCES]
    keys = songplays.select([F.col(column).cast("string").alias(table) for column, table, _ in FACT_REFERENCES])
    return keys.unpivot([], tables, "table_name", "key_value")


def append_delivery(
    wh: Warehouse,
    log_lines: DataFrame,
    json_paths: DataFrame,
    song_docs: DataFrame,
    received: date,
    map_name: str = "events_v1",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Load a delivery alone into emptied staging tables, append its star rows, and check the keys.

    Returns and stores what the delivery did to the keys (table ``key_findings``):
    values of declared keys that are repeated since now, and references of its
    song plays that no stored dimension row has. Only the delivery's rows are
    counted; stored counts are read where a bucket holds one of its keys or
    references, and the stored star rows are not read at all.
    """
    wh.create_tables([*ALL_TABLES, KEY_COUNTS, KEY_FINDINGS])
    wh.reset(list(STAGING_TABLES))
    pipeline.load_staging(wh, log_lines, json_paths, song_docs, map_name)
    before = {s.name: len(wh.batches(s.name)) for s in STAR_TABLES}
    pipeline.build_star(wh)
    new = {
        s.name: wh.spark.read.schema(s.schema).parquet(*wh.batches(s.name)[before[s.name]:]) for s in STAR_TABLES
    }

    bucket = _bucket("table_name", "key_value", buckets=buckets)
    counted = _key_rows(new).withColumn("repeated_since", F.lit(None).cast("date")).persist(StorageLevel.DISK_ONLY)
    known = _stored_buckets(wh, "key_counts", counted, bucket)
    merged = known.unionByName(counted).groupBy("table_name", "key_value").agg(
        F.sum("row_count").alias("row_count"), F.min("repeated_since").alias("repeated_since")
    )
    today = F.lit(received)
    since = F.when(F.col("row_count") > 1, F.coalesce("repeated_since", today))
    entries = wh.replace_buckets("key_counts", merged.withColumn("repeated_since", since), bucket)

    written = [e.batch for e in entries if e.action == "append"]
    counts = wh.spark.read.schema(KEY_COUNTS.schema).parquet(*written) if written else wh.read("key_counts")
    repeated = counts.where(F.col("repeated_since") == today)
    # Plays rarely refer to rows of earlier deliveries: only such references are looked up in stored counts.
    references = _references(new["songplays"])
    not_new = orphan_keys(references, "key_value", counted, "key_value", ("table_name",)).persist(StorageLevel.DISK_ONLY)
    earlier = _stored_buckets(wh, "key_counts", not_new, bucket)
    missing = not_new.join(earlier, ["table_name", "key_value"], "left_anti")
    findings = repeated.select(F.lit("repeated").alias("finding"), "table_name", "key_value", "row_count").unionByName(
        missing.select(F.lit("missing").alias("finding"), "table_name", "key_value", "row_count")
    )
    found = wh.write_batch("key_findings", findings.withColumn("received", today))
    wh.commit([*entries, found])
    counted.unpersist()
    not_new.unpersist()
    return wh.batch_rows(found)


def repeated_keys(wh: Warehouse) -> DataFrame:
    """Declared keys that more than one stored star row carries, and since which delivery."""
    return wh.read("key_counts").where(F.col("row_count") > 1)
