"""Typed tracks, feedback, numbered log lines and bucketed joins, against plain versions."""

from __future__ import annotations

import random

import pytest

from encore.plans import pipeline, playback
from encore.plans.warehouse import Warehouse
from encore.sources.json_load import read_event_logs
from encore.sources.tables import play_log, read_table, song_catalog
from tests.conftest import sf_dir


def _pieces(artist, title):
    words = [w for w in f"{artist} {title}".lower().split(" ") if w]
    text = " ".join(words)
    return {text[i : i + 3] for i in range(len(text) - 2)}


@pytest.fixture(scope="module")
def odd(spark):
    return [read_table(spark, sf_dir("odd"), "typed_plays"), song_catalog(spark, sf_dir("odd")), play_log(spark, sf_dir("odd"))]


@pytest.fixture(scope="module")
def plain_matches(odd):
    plays, songs = (df.collect() for df in odd[:2])
    catalog = [(s.song_id, _pieces(s.artist_name, s.title)) for s in songs if None not in (s.song_id, s.artist_name, s.title)]
    found = {}
    for track in {(p.artist, p.song) for p in plays if None not in (p.artist, p.song)}:
        own = _pieces(*track)
        for song_id, other in catalog:
            alike = len(own & other) / max(len(own | other), 1)
            if alike >= 0.5:
                found[(*track, song_id)] = max(alike, found.get((*track, song_id), 0))
    return found


def test_feedback_goes_to_the_track_that_played(spark):
    events = read_table(spark, sf_dir("sf0.001"), "listener_log")
    rows = {tuple(r): r for r in events.collect()}.values()
    plays = [r for r in rows if r.page == "NextSong"]
    expected = {}
    for r in plays:
        expected.setdefault((r.artist, r.song), [0, 0, 0, 0])[0] += 1
    for r in rows:
        if r.page in playback.FEEDBACK:
            before = [p for p in plays if (p.user_id, p.session_id) == (r.user_id, r.session_id) and p.ts <= r.ts]
            near = min(before, key=lambda p: (-p.ts, p.artist is None, p.artist or "", p.song is None, p.song or ""), default=None)
            track = (near.artist, near.song) if near else (None, None)
            expected.setdefault(track, [0, 0, 0, 0])[1 + list(playback.FEEDBACK).index(r.page)] += 1
    got = playback.track_feedback(events).collect()
    assert {(r.artist, r.song): list(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    draw = random.Random(5)
    files = {f"{k}.json": [draw.choice(["", "  ", "é" * draw.randint(1, 90), "x\r", "y z"]) for _ in range(900 * k)] for k in (1, 2)}
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        read = read_event_logs(spark, str(tmp_path / "in"))
        assert spark.read.option("lineSep", "\n").text(str(tmp_path / "in")).rdd.getNumPartitions() > 20
        got = {(r.file_path.rsplit("/", 1)[1], r.line_no): r.line for r in read.collect()}
        paths = read_table(spark, sf_dir("sf0.001"), "json_paths")
        bad = pipeline.quarantine_log_folder(Warehouse(spark, str(tmp_path / "wh"), new=True), str(tmp_path / "in"), paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {(name, i): x for name, lines in files.items() for i, x in enumerate(lines, 1)}
    assert {(r.file_path, r.line_no): r.line for r in bad} == {k: x for k, x in got.items() if x.strip()}
