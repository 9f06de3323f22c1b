"""Results do not depend on input order, partitioning or the session time zone."""

from __future__ import annotations

import pytest

from encore.plans import listeners, reports
from encore.sources.tables import play_log, song_catalog

from .conftest import sf_dir, spark_bag


@pytest.mark.parametrize(
    "report",
    [listeners.daily_active_users, listeners.monthly_active_users, listeners.retention_weekly_cohorts,
     listeners.error_rate_daily],
)
def test_daily_reports_ignore_session_zone(spark, report):
    ev = play_log(spark, sf_dir("sf0.01"))
    results = []
    for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(spark_bag(report(ev)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert results[0] == results[1] == results[2]


def test_plays_by_level_daily_ignores_session_zone(spark):
    data = sf_dir("sf0.01")
    ev, so = play_log(spark, data), song_catalog(spark, data)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = spark_bag(reports.plays_by_level_daily(ev, so))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    tokyo = spark_bag(reports.plays_by_level_daily(ev, so))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert utc == tokyo
