"""Approximate, graph and similarity jobs against exact brute-force answers."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore import jobs

from .conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


def _play_rows(spark, data):
    return spark.read.parquet(f"{data}/play_log.parquet").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_listeners_within_five_percent(spark, folder):
    data = sf_dir(folder)
    exact = {r.activity_date: r.active_users for r in jobs.daily_active_users(spark, data).collect()
             if r.active_users > 0}
    approx = {r.activity_date: r.approx_active_users for r in jobs.approx_daily_listeners(spark, data).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_listeners_per_song(spark, folder):
    data = sf_dir(folder)
    fact = jobs.fact_songplays(spark, data).collect()
    plays, users = Counter(), defaultdict(set)
    for r in fact:
        plays[r.song_id] += 1
        if r.user_id is not None:
            users[r.song_id].add(r.user_id)
    got = {r.song_id: (r.plays, r.approx_listeners) for r in jobs.approx_listeners_per_song(spark, data).collect()}
    assert set(got) == set(plays)
    for song, (p, est) in got.items():
        assert p == plays[song]
        assert abs(est - len(users[song])) <= 0.05 * len(users[song])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_songs_bounds(spark, folder):
    data = sf_dir(folder)
    plays = Counter(r.song_id for r in jobs.fact_songplays(spark, data).collect())
    n = sum(plays.values())
    got = {r.song_id: r.est_plays for r in jobs.approx_top_songs(spark, data).collect()}
    for song, p in plays.items():
        if p >= 0.01 * n:
            assert song in got
        if p < 0.009 * n:
            assert song not in got
    for song, est in got.items():
        assert abs(est - plays[song]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_length_quantiles_within_two_percent(spark, folder):
    data = sf_dir(folder)
    groups = defaultdict(list)
    for r in _play_rows(spark, data):
        if r.page == "NextSong" and r.length is not None:
            groups[r.level].append(r.length)
    got = {r.level: (r.p50, r.p90, r.p99) for r in jobs.approx_length_quantiles(spark, data).collect()}
    assert set(got) == set(groups)
    for level, values in groups.items():
        values.sort()
        for q, est in zip((0.5, 0.9, 0.99), got[level]):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(est - exact) <= 0.02 * abs(exact)


def _exact_pagerank(rows):
    at = Counter()
    for r in rows:
        if r.page == "NextSong" and r.song is not None and r.artist is not None and r.session_id is not None:
            at[(r.session_id, r.item_in_session, r.artist)] += 1
    weights = Counter()
    by_pos = defaultdict(list)
    for (sess, item, artist), n in at.items():
        by_pos[(sess, item)].append((artist, n))
    for (sess, item), here in by_pos.items():
        for a, na in here:
            for b, nb in by_pos.get((sess, item + 1), []) if item is not None else []:
                if a != b:
                    weights[(a, b)] += na * nb
    nodes = sorted({a for a, _ in weights} | {b for _, b in weights})
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        spread = np.divide(r, out, out=np.zeros(n), where=out > 0)
        nxt = 0.15 / n + 0.85 * (dangling / n + m @ spread)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def test_artist_pagerank_matches_power_iteration(spark):
    data = sf_dir("sf0.001")
    exact = _exact_pagerank(_play_rows(spark, data))
    got = {r.artist: r.rank for r in jobs.artist_pagerank(spark, data).collect()}
    assert set(got) == set(exact)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for artist, rank in exact.items():
        assert abs(got[artist] - rank) < 1e-8


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_song_similarity_bounds(spark, folder):
    data = sf_dir(folder)
    sets = defaultdict(set)
    for r in jobs.fact_songplays(spark, data).collect():
        if r.user_id and r.song_id is not None:
            sets[r.song_id].add(r.user_id)
    sets = {s: u for s, u in sets.items() if len(u) >= 5}
    got = {(r.song_a, r.song_b): r.jaccard for r in jobs.song_similarity_minhash(spark, data).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.4 and abs(got[(a, b)] - j) <= 0.1
    assert all(a < b for a, b in got)
