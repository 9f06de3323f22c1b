"""Physical plans: no Python UDFs, no all-pairs joins, no whole-table single partition,
and only the needed columns read from Parquet."""

from __future__ import annotations

import re

import pytest

from encore import jobs

from .conftest import sf_dir

PLAN_JOBS = [
    "fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_time",
    "check_not_null", "check_varchar_width", "check_unique_keys", "check_foreign_keys",
    "plays_enriched", "plays_by_hour", "plays_weekday_hour", "plays_by_level_daily",
    "plays_by_state", "top_songs_per_state", "artist_monthly_trend", "plays_rollup_calendar",
    "plays_cube_state_level", "artist_geo_cells", "listener_song_counts", "match_rate_daily",
    "relaxed_match_songplays", "daily_active_users", "monthly_active_users", "error_rate_daily",
    "user_agent_platforms", "session_summary", "sessionize_by_gap", "user_level_history",
    "monthly_upgrades", "upgrade_funnel_monthly", "churned_users", "user_activity_summary", "retention_weekly_cohorts",
    "song_transitions", "staging_profile", "repeated_events_report", "catalog_quality_report",
    "release_groups", "artists_conformed", "approx_daily_listeners", "approx_length_quantiles",
    "approx_listeners_per_song", "validate_json_paths", "song_files_key_drift",
]
TOP_K_JOBS = ["top_songs", "top_artists", "unmatched_tracks_top"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS + TOP_K_JOBS)
def test_no_python_or_all_pairs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_one_partition_takes_only_totals(spark, name):
    # A task sends one row of partial totals at most; rows themselves never meet in one partition.
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001"))).splitlines()
    for line, below in zip(plan, plan[1:], strict=False):
        if "Exchange SinglePartition" in line:
            assert re.search(r"Aggregate\(keys=\[\], functions=\[(partial|merge)_", below), below


@pytest.mark.parametrize("name", TOP_K_JOBS)
def test_top_k_ranks_only_k_rows(spark, name):
    plan = getattr(jobs, name)(spark, sf_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("daily_active_users", {"ts", "user_id", "page"}),
        ("error_rate_daily", {"ts", "status"}),
        ("dim_time", {"ts"}),
        ("user_agent_platforms", {"user_agent", "user_id"}),
    ],
)
def test_scan_reads_only_needed_columns(spark, name, columns):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    read = {field.split(":")[0] for field in schemas[0].split(",")}
    assert read == columns


def test_page_filter_reaches_scan(spark):
    plan = _plan(jobs.fact_songplays(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan


def test_profile_counts_each_value_by_itself(spark):
    # A grouped row holds a column's name and one value, not a place for each column.
    plan = _plan(jobs.staging_profile(spark, sf_dir("sf0.001")))
    grouped = {len(keys.split(", ")) for keys in re.findall(r"HashAggregate\(keys=\[([^\]]+)\]", plan)}
    assert grouped == {1, 2}
