"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.operators.identity import with_dense_identity, with_identity
from encore.operators.sessions import gap_sessions, value_runs
from encore.plans import pipeline, quality
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENTS

from . import golden


def test_dense_identity_is_ordered_and_gapless(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None, "é"]), rng.randint(-3, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = with_dense_identity(df, "id", start=100).collect()
    assert sorted(r.id for r in got) == list(range(100, 600))
    key = lambda r: (r.k is not None, r.k or "", r.v)  # NULLs first, then ascending
    by_id = [(r.k, r.v) for r in sorted(got, key=lambda r: r.id)]
    assert by_id == [(r.k, r.v) for r in sorted(got, key=key)]


def test_unique_identity_across_partitions(spark):
    df = spark.range(1000).repartition(9)
    ids = [r.sid for r in with_identity(df, "sid", 42).collect()]
    assert len(set(ids)) == 1000 and min(ids) >= 42


def _brute_sessions(points, gap):
    out = {}
    for key in {k for k, _ in points}:
        times = sorted(t for k, t in points if k == key)
        start = prev = times[0]
        count = 0
        for t in times:
            if t - prev > gap:
                out[(key, start)] = (prev, count)
                start, count = t, 0
            prev = t
            count += 1
        out[(key, start)] = (prev, count)
    return out


def test_gap_sessions_across_bucket_edges(spark):
    rng = random.Random(9)
    points = []
    for key in ("u1", "u2", "u3"):
        t = 0
        for _ in range(400):
            t += rng.choice([1, 5, 10, 29, 30, 31, 90, 200])
            points.append((key, t))
            if rng.random() < 0.1:
                points.append((key, t))  # repeated row
    df = spark.createDataFrame(points, "k string, ts long")
    got = gap_sessions(df, "k", "ts", 30, {"n": F.lit(1)}, bucket_ms=50).collect()
    assert {(r.k, r.session_start): (r.session_end, r.n) for r in got} == _brute_sessions(points, 30)


def test_value_runs_across_bucket_edges(spark):
    rng = random.Random(3)
    rows, t = [], 0
    for _ in range(300):
        t += rng.randint(1, 20)
        rows.append(("u", t, rng.choice(["free", "free", "paid"])))
    df = spark.createDataFrame(rows, "k string, ts long, level string")
    got = sorted((r.valid_from, r.level, r.valid_to) for r in value_runs(df, "k", "ts", "level", bucket_ms=37).collect())
    expected, prev = [], None
    for ts, level in sorted((r[1], r[2]) for r in rows):
        if level != prev:
            expected.append([ts, level, None])
            prev = level
    for a, b in zip(expected, expected[1:]):
        a[2] = b[0]
    assert got == [tuple(e) for e in expected]


def test_warehouse_tables_as_sql_views(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    pipeline.run_etl(wh, golden.log_lines_df(spark), golden.json_paths_df(spark), golden.song_docs_df(spark))
    views = wh.register_views(prefix="night_")
    assert "night_songplays" in views
    n = spark.sql("SELECT count(*) FROM night_songplays s JOIN night_songs USING (song_id)").first()[0]
    assert n == 3


def test_positional_append(spark, tmp_path):
    from encore.schemas import SONGS

    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    wh.create_tables([SONGS])
    # Columns named differently but in the table's order, as INSERT ... SELECT matches them.
    df = spark.createDataFrame([("S1", "Tide", "A1", 2001, 200.5)], "a string, b string, c string, d long, e double")
    wh.append("songs", df, by_position=True)
    row = wh.read("songs").collect()[0]
    assert (row.song_id, row.title, row.artist_id, row.year, row.duration) == ("S1", "Tide", "A1", 2001, 200.5)


def test_value_runs_put_the_running_value_first_among_ties(spark):
    draw = random.Random(4)
    rows = [(k, ts, level) for k in range(30) for ts in range(25) for level in draw.choice([("free",), ("paid",), ("free", "paid")])]
    df = spark.createDataFrame(rows, "k int, ts long, level string")
    got = sorted((r.k, r.valid_from, r.level, r.valid_to) for r in value_runs(df, "k", "ts", "level", bucket_ms=7).collect())
    expected = []
    for k in range(30):
        running, starts = None, []
        for ts in range(25):
            levels = sorted({level for key, at, level in rows if (key, at) == (k, ts)}, key=lambda level: (level != running, level))
            for level in levels:
                if level != running:
                    starts.append((ts, level))
                running = level
        ends = [ts for ts, _ in starts[1:]] + [None]
        expected += [(k, ts, level, end) for (ts, level), end in zip(starts, ends, strict=True)]
    assert got == sorted(expected, key=lambda r: r[:3])
    later = [r[:2] for r in got if r[1] > 0]
    assert len(later) == len(set(later))


def test_profile_of_odd_values(spark):
    schema = STAGING_EVENTS.schema
    values = [(None, None, ""), (0.0, 1, "é"), (-0.0, 1, "é"), (float("nan"), 10, "E"), (float("nan"), None, None), (0.1, 2, "null")]
    rows = [{"length": length, "ts": ts, "song": song} for length, ts, song in values]
    full = [tuple(r.get(c) for c in schema.names) for r in rows]
    got = {r.column_name: tuple(r)[1:] for r in quality.staging_profile(spark.createDataFrame(full, schema)).collect()}
    assert got.pop("length") == (1, 0, 3, None)
    assert got.pop("ts") == (2, 0, 3, None)
    assert got.pop("song") == (1, 1, 4, 4)
    assert len(got) == 15 and set(got.values()) == {(6, 0, 0, None)}
    empty = quality.staging_profile(spark.createDataFrame([], schema)).collect()
    assert [tuple(r) for r in empty] == [(c, 0, 0, 0, None) for c in schema.names]
