"""Warehouse lifecycle and the nightly load: reruns, resets, failures and restarts."""

from __future__ import annotations

import pytest

from encore.plans import pipeline
from encore.plans.warehouse import Warehouse
from encore.schemas import SONGPLAYS, STAGING_EVENTS, STAR_TABLES
from encore.sources import json_load

from . import golden


def _inputs(spark, lines=golden.EVENT_LINES):
    return golden.log_lines_df(spark, lines), golden.json_paths_df(spark), golden.song_docs_df(spark)


def _sizes(df):
    return {r.table_name: r.row_count for r in df.collect()}


ONE_RUN = {
    "staging_events": 9, "staging_songs": 4, "songplays": 3, "users": 6,
    "songs": 3, "artists": 3, "time": 7,
}


def test_run_etl_golden(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    assert _sizes(pipeline.run_etl(wh, *_inputs(spark))) == ONE_RUN
    ids = [r.songplay_id for r in wh.read("songplays").collect()]
    assert len(set(ids)) == 3


def test_second_run_appends(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    pipeline.run_etl(wh, *_inputs(spark))
    sizes = _sizes(pipeline.run_etl(wh, *_inputs(spark)))
    assert sizes["staging_events"] == 18 and sizes["staging_songs"] == 8
    assert sizes["songplays"] == 15
    assert sizes["users"] == 12 and sizes["time"] == 14
    ids = [r.songplay_id for r in wh.read("songplays").collect()]
    assert len(set(ids)) == 15


def test_full_refresh_is_repeatable(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    pipeline.run_etl(wh, *_inputs(spark))
    assert _sizes(pipeline.full_refresh(wh, *_inputs(spark))) == ONE_RUN
    assert _sizes(pipeline.full_refresh(wh, *_inputs(spark))) == ONE_RUN


def test_create_and_drop_twice(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    wh.create_tables([STAGING_EVENTS])
    wh.append("staging_events", json_load.load_events(*_inputs(spark)[:2]))
    wh.create_tables([STAGING_EVENTS])
    assert wh.row_count("staging_events") == 9
    wh.drop_tables(["staging_events"])
    wh.drop_tables(["staging_events"])
    assert not wh.exists("staging_events")


def test_empty_input_gives_empty_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    sizes = _sizes(pipeline.run_etl(wh, golden.log_lines_df(spark, []), golden.json_paths_df(spark),
                                     golden.song_docs_df(spark, [])))
    assert set(sizes.values()) == {0}
    for spec in STAR_TABLES:
        assert wh.read(spec.name).schema == spec.schema


def test_bad_record_stops_before_star(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    lines = golden.EVENT_LINES + ['{"userId":"9","ts":"abc"}']
    with pytest.raises(Exception, match="bad_value"):
        pipeline.run_etl(wh, *_inputs(spark, lines))
    assert not wh.exists("songplays") or wh.row_count("songplays") == 0
    assert wh.row_count("staging_events") == 0


def test_missing_user_id_fails_users(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    lines = golden.EVENT_LINES + ['{"page":"Home","ts":1541289600000}']
    with pytest.raises(pipeline.StarConstraintError, match="users"):
        pipeline.run_etl(wh, *_inputs(spark, lines))
    assert wh.row_count("songplays") == 3
    assert wh.row_count("users") == 0 and wh.row_count("time") == 0


@pytest.mark.parametrize("level", ["x" * 11, "é" * 6])
def test_over_wide_level_fails(spark, tmp_path, level):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    lines = golden.EVENT_LINES + [f'{{"userId":"7","level":"{level}","ts":1541289600000}}']
    with pytest.raises(pipeline.StarConstraintError, match="width level"):
        pipeline.run_etl(wh, *_inputs(spark, lines))


def test_restart_after_every_stop_point(spark, tmp_path):
    class Stop(RuntimeError):
        pass

    class Stopping(Warehouse):
        def __init__(self, root, stop_after):
            super().__init__(spark, root)
            self.left = stop_after

        def commit(self, entries, tag=None):
            if self.left == 0:
                raise Stop()
            self.left -= 1
            super().commit(entries, tag)

    root = str(tmp_path / "wh")
    attempts = 0
    for stop_after in range(1, 30):
        attempts += 1
        try:
            pipeline.run_etl(Stopping(root, stop_after), *_inputs(spark), run_id="night-1")
            break
        except Stop:
            continue
    assert attempts > 3
    wh = Warehouse(spark, root)
    assert _sizes(wh.table_sizes(list(ONE_RUN))) == ONE_RUN
    assert _sizes(pipeline.run_etl(wh, *_inputs(spark), run_id="night-1")) == ONE_RUN
    ids = [r.songplay_id for r in wh.read("songplays").collect()]
    assert len(set(ids)) == 3


def test_quarantine_sets_bad_rows_aside(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    # Bad records made up for the test: a truncated object, a text timestamp, a repeated key.
    lines = golden.EVENT_LINES + [
        '{"userId":"9","ts":15', '{"userId":"9","ts":"abc"}', '{"userId":"9","userId":"8"}',
        '{"userId":"7","level":"premium-plus","page":"Home","ts":1541289600000}',
    ]
    docs = golden.SONG_DOCUMENTS + [("song_data/X/x.json", '{"song_id":"S7","year":"2001"}')]
    report = {
        r.table_name: (r.rows_loaded, r.rows_rejected)
        for r in pipeline.run_etl_quarantine(
            wh, golden.log_lines_df(spark, lines), golden.json_paths_df(spark), golden.song_docs_df(spark, docs)
        ).collect()
    }
    assert report["staging_events"] == (10, 3)
    assert report["staging_songs"] == (4, 1)
    assert report["users"] == (6, 1)
    assert report["songplays"] == (3, 0)
    rejects = wh.read("staging_rejects").collect()
    assert {(r.table_name, r.reason) for r in rejects} == {
        ("staging_events", "not_json"), ("staging_events", "bad_value"),
        ("staging_events", "repeated_key"), ("staging_songs", "bad_value"),
    }
    assert all(r.raw_text for r in rejects)
    bad_user = wh.read("users_rejects").collect()
    assert [r.violations for r in bad_user] == [["width:level"]]


def test_incremental_file_load_skips_recorded_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    good = golden.log_lines_df(spark, golden.EVENT_LINES, "log/a.json")
    bad = golden.log_lines_df(spark, ['{"userId":"1"}', '{"ts":"x"}'], "log/b.json")
    paths = golden.json_paths_df(spark)
    first = pipeline.incremental_file_load(wh, good.unionByName(bad), paths)
    assert {(r.file_path, r.status, r.rows) for r in first.collect()} == {
        ("log/a.json", "loaded", 9), ("log/b.json", "rejected", 0),
    }
    more = golden.log_lines_df(spark, golden.EVENT_LINES[:2], "log/c.json")
    pipeline.incremental_file_load(wh, good.unionByName(bad).unionByName(more), paths)
    assert wh.row_count("staging_events") == 11
    assert wh.read("file_ledger").count() == 3


def test_missing_ts_fails_time_after_users(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    # A made-up event with no ts: it is the listener's newest row.
    lines = golden.EVENT_LINES + ['{"userId":"4","firstName":"Di","lastName":"Fe","level":"paid","page":"Home"}']
    with pytest.raises(pipeline.StarConstraintError, match="time: not_null ts_raw"):
        pipeline.run_etl(wh, *_inputs(spark, lines))
    levels = {r.user_id: r.level for r in wh.read("users").collect()}
    assert levels["4"] == "paid"
    assert wh.row_count("songs") == 3 and wh.row_count("artists") == 3


def test_incremental_load_one_file_per_call(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    paths = golden.json_paths_df(spark)
    lines = (
        golden.log_lines_df(spark, golden.EVENT_LINES[:3], "log/a.json")
        .unionByName(golden.log_lines_df(spark, ['{"ts":"x"}'], "log/b.json"))
        .unionByName(golden.log_lines_df(spark, golden.EVENT_LINES[3:], "log/c.json"))
    )
    seen = []
    for _ in range(4):
        ledger = pipeline.incremental_file_load(wh, lines, paths, files_per_run=1)
        seen.append(sorted(r.file_path for r in ledger.collect()))
    assert seen == [["log/a.json"], ["log/a.json", "log/b.json"], ["log/a.json", "log/b.json", "log/c.json"],
                    ["log/a.json", "log/b.json", "log/c.json"]]
    assert wh.row_count("staging_events") == 9


def test_dense_fact_ids_across_runs(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    pipeline.run_etl(wh, *_inputs(spark), dense_ids=True)
    first = sorted(r.songplay_id for r in wh.read("songplays").collect())
    assert first == [0, 1, 2]
    pipeline.run_etl(wh, *_inputs(spark), dense_ids=True)
    assert sorted(r.songplay_id for r in wh.read("songplays").collect()) == list(range(15))
