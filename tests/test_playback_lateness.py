"""Skips, simultaneous sessions and delays against plain Python over small random rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import UTC, datetime

from encore.plans import lateness, playback, quality
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENTS, STAGING_SONGS

from . import golden

DAY = 86_400_000


def _plays(seed: int) -> list[tuple]:
    """Made-up plays, some across midnight, with repeats, ties and missing values."""
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        ts = rng.choice([None, *[DAY + rng.randrange(-900, 900) * 1000 + rng.choice([0, 500]) for _ in range(20)]])
        rows.append((
            rng.choice(["NextSong"] * 9 + ["Home"]), rng.choice(["a", "b"]), rng.choice(["x", "y", None]),
            rng.choice([200.7, 30.2, 0.5, 90.0]), rng.choice([1, 2, 3, 4]), rng.choice(["u", "v", "w", "", None]), ts,
        ))
    return rows + rows[:40]


def _frame(spark, rows):
    return spark.createDataFrame(
        rows, "page string, artist string, song string, length double, session_id long, user_id string, ts long"
    )


def test_track_skip_rates(spark):
    rows = _plays(1)
    kept = {r[1:] for r in rows if r[0] == "NextSong" and None not in (r[1], r[2], r[6])}
    counts = defaultdict(lambda: [0, 0])
    for artist, song, length, session, user, ts in kept:
        later = [r[5] for r in kept if r[3:5] == (session, user) and r[5] > ts]
        if later:
            counts[artist, song][0] += 1
            counts[artist, song][1] += min(later) - ts < math.floor(length) * 1000
    found = {(r.artist, r.song): [r.plays, r.skips] for r in playback.track_skip_rates(_frame(spark, rows)).collect()}
    assert found == dict(counts)


def test_concurrent_streams(spark):
    rows = _plays(2)
    kept = {r[3:] for r in rows if r[0] == "NextSong" and r[5] and r[6] is not None}
    heard = []
    for length, session, user, ts in kept:
        later = [r[3] for r in kept if r[1:3] == (session, user) and r[3] > ts]
        heard.append((user, session, ts, min([ts + math.floor(length) * 1000, *later])))
    expected = {}
    for user in {h[0] for h in heard}:
        own = [h for h in heard if h[0] == user]
        open_at = {t: len({s for _, s, a, b in own if a <= t < b}) for _, _, t, _ in own}
        peak = max(open_at.values())
        if peak >= 2:
            expected[user] = (peak, min(t for t, n in open_at.items() if n == peak))
    found = {r.user_id: (r.peak_sessions, r.peak_at) for r in playback.concurrent_streams(_frame(spark, rows)).collect()}
    assert expected and found == expected


def test_late_events_report(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 5, 2 * DAY, 2 * DAY + 7, None]), 3 * DAY + rng.randrange(200_000), rng.choice("ab"))
        for _ in range(700)
    ]
    groups = defaultdict(list)
    for ts, received, source in rows:
        if ts is not None:
            groups[datetime.fromtimestamp(ts / 1000, UTC).date(), source].append(received - ts)
    expected = {
        k: (len(d), sum(x > 3_600_000 for x in d), sorted(d)[-(-99 * len(d) // 100) - 1], max(d)) for k, d in groups.items()
    }
    events = spark.createDataFrame(rows, "ts long, received_at long, source string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in lateness.late_events_report(events).collect()}
    assert found == expected


def test_load_reconciliation(spark):
    # Made-up lines: two blank ones and one that isn't JSON.
    lines = golden.log_lines_df(spark, [*golden.EVENT_LINES, "", "  ", "{oops"])
    row = quality.load_reconciliation(lines, golden.json_paths_df(spark), golden.song_docs_df(spark)).groupBy().sum().first()
    lines, blank, rejected, staged, plays, matched, facts = row
    assert (lines, blank, rejected, staged) == (len(golden.EVENT_LINES) + 3, 2, 1, len(golden.EVENT_LINES))
    assert facts == 3 and matched <= plays <= staged


def test_published_tables_hide_replaced_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    wh.create_tables([STAGING_EVENTS, STAGING_SONGS])
    songs = [spark.createDataFrame([(s,) + (None,) * 8], STAGING_SONGS.schema) for s in ("S1", "S2", "S3")]
    wh.append("staging_songs", songs[0])
    wh.replace("staging_songs", songs[1])
    wh.write_batch("staging_songs", songs[0])  # never committed
    wh.publish(["staging_songs", "staging_events"])
    other = spark.newSession()
    assert [r.song_id for r in other.sql("SELECT song_id FROM staging_songs").collect()] == ["S2"]
    assert other.sql("SELECT * FROM staging_events").count() == 0
    wh.append("staging_songs", songs[2])
    wh.publish(["staging_songs"])
    assert {r.song_id for r in other.sql("SELECT song_id FROM staging_songs").collect()} == {"S2", "S3"}
    for name in ("staging_songs", "staging_events"):
        spark.sql(f"DROP VIEW {name}")
