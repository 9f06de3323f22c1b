"""Models against their stated guarantees."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from encore import jobs

from .conftest import sf_dir


def test_recommendations_skip_played_songs(spark):
    data = sf_dir("sf0.001")
    recs = jobs.song_recommendations(spark, data).collect()
    played = defaultdict(set)
    for r in jobs.listener_song_counts(spark, data).collect():
        played[r.user_id].add(r.song_id)
    catalog = {r.song_id for r in jobs.fact_songplays(spark, data).select("song_id").distinct().collect()}
    by_user = defaultdict(list)
    for r in recs:
        assert r.song_id not in played[r.user_id]
        by_user[r.user_id].append(r.rank)
    for user, ranks in by_user.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
        assert len(ranks) == min(10, len(catalog - played[user]))


@pytest.mark.parametrize("job", ["listener_kmeans", "churn_model"])
def test_models_score_every_listener_once(spark, job):
    rows = getattr(jobs, job)(spark, sf_dir("sf0.01")).collect()
    users = [r.user_id for r in rows]
    assert len(users) == len(set(users)) and all(users)


@pytest.mark.parametrize("job", ["level_classifier", "churn_model"])
def test_models_run_after_observed_loads(spark, job):
    # A load records row-count observations on the session; scoring must not
    # ship anything that refers back to the session.
    data = sf_dir("sf0.001")
    jobs.load_events_quarantine(spark, data).count()
    getattr(jobs, job)(spark, data).write.format("noop").mode("overwrite").save()
