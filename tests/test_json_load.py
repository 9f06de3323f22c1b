"""JSON loading against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from encore.schemas import STAGING_EVENTS, STAGING_SONGS
from encore.sources import json_load
from encore.sources.tables import read_table

from . import golden
from .conftest import sf_dir

INT_RANGES = {T.IntegerType: (-(2**31), 2**31 - 1), T.LongType: (-(2**63), 2**63 - 1)}


class _Repeated(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def reference_parse(text, keys, schema):
    """(values, reason) for one record, written directly from the loading rules."""
    try:
        obj = json.loads(text, parse_float=Decimal, object_pairs_hook=_no_repeats)
    except _Repeated:
        return None, "repeated_key"
    except ValueError:
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    values, bad = [], False
    for key, field in zip(keys, schema.fields):
        v = obj.get(key)
        t = type(field.dataType)
        if v is None:
            values.append(None)
        elif t is T.StringType:
            if isinstance(v, (dict, list)):
                bad = True
                values.append(None)
            elif isinstance(v, bool):
                values.append("true" if v else "false")
            else:
                values.append(str(v) if not isinstance(v, str) else v)
        else:
            if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
                bad = True
                values.append(None)
            elif t is T.DoubleType:
                values.append(float(v))
            else:
                lo, hi = INT_RANGES[t]
                if v != int(v) or not lo <= int(v) <= hi:
                    bad = True
                    values.append(None)
                else:
                    values.append(int(v))
    return values, ("bad_value" if bad else None)


def test_texts_that_only_begin_well_are_refused(spark):
    # made-up broken lines for the test
    good = ['{"a":1,"b":"x"}', ' {"a":2.0,"b":1e20} ']
    bad = ['{"a":1}]', '{"a":1}] trailing words', '{"a":1},{"a":2}', '{"a":1} x', '[{"a":1}]', '{"a":1', '{"a":200.00000000049}']
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    rows = spark.createDataFrame([(t,) for t in good + bad], "line string")
    got = {r.line: r for r in json_load.parse_records(rows, "line", ["$['a']", "$['b']"], schema).collect()}
    assert [(got[t].a, got[t].b, got[t].reason) for t in good] == [(1, "x", None), (2, "1" + "0" * 20, None)]
    assert [got[t].reason for t in bad] == ["not_json"] * 6 + ["bad_value"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_lines_match_reference(spark, folder):
    data = sf_dir(folder)
    lines = read_table(spark, data, "log_lines")
    paths = json_load.checked_paths(read_table(spark, data, "json_paths"), "events_v1", STAGING_EVENTS.schema)
    keys = [p[3:-2] for p in paths]
    parsed = json_load.parse_event_lines(lines, paths).collect()
    raw = {(r.file_path, r.line_no): r.line for r in lines.collect()}
    non_blank = {k: v for k, v in raw.items() if v.strip()}
    assert len(parsed) == len(non_blank)
    for row in parsed:
        values, reason = reference_parse(row.line, keys, STAGING_EVENTS.schema)
        assert row.reason == reason, row.line
        if reason is None:
            assert tuple(row[c] for c in STAGING_EVENTS.columns) == tuple(values), row.line


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_song_documents_match_reference(spark, folder):
    docs = read_table(spark, sf_dir(folder), "song_files")
    keys = STAGING_SONGS.columns
    for row in json_load.parse_song_documents(docs).collect():
        values, reason = reference_parse(row.body, keys, STAGING_SONGS.schema)
        assert row.reason == reason, row.body
        if reason is None:
            assert tuple(row[c] for c in keys) == tuple(values), row.body


def test_strict_event_load_fails_whole(spark):
    # A truncated line, made up for the test, among good ones.
    lines = golden.EVENT_LINES[:2] + ['{"userId":"9","ts":15'] + golden.EVENT_LINES[2:]
    df = json_load.load_events(golden.log_lines_df(spark, lines), golden.json_paths_df(spark))
    with pytest.raises(Exception, match="not_json"):
        df.collect()


@pytest.mark.parametrize(
    "line, reason",
    [
        ('{"userId":"9","ts":"abc"}', "bad_value"),
        ('{"userId":"9","status":1.5}', "bad_value"),
        ('{"userId":"9","sessionId":3000000000}', "bad_value"),
        ('{"userId":"9","ts":"1541289599999"}', "bad_value"),
        ('{"userId":"9","userId":"9"}', "repeated_key"),
        ('{"userId":"9"} {"userId":"8"}', "not_json"),
        ('{"userId":"9"}, {"userId":"8"}', "not_json"),
        ("[1, 2]", "not_json"),
        ('{"userId":"9","ts":1541289599999.0,"registration":1.5e3}', None),
    ],
)
def test_event_line_reasons(spark, line, reason):
    paths = [f"$['{k}']" for k in golden.EVENT_KEYS]
    got = json_load.parse_event_lines(golden.log_lines_df(spark, [line]), paths).collect()
    assert [r.reason for r in got] == [reason]


def test_blank_lines_are_skipped(spark):
    lines = ["", "   ", "\t"] + golden.EVENT_LINES[:1]
    df = json_load.load_events(golden.log_lines_df(spark, lines), golden.json_paths_df(spark))
    assert df.count() == 1


def test_short_path_map_rejected_before_reading(spark):
    short = golden.json_paths_df(spark, golden.EVENT_KEYS[:17])
    # The lines are not even valid; the map check must fail first.
    broken = golden.log_lines_df(spark, ["{"])
    with pytest.raises(json_load.PathMapError):
        json_load.load_events(broken, short)


def test_miscased_song_key_leaves_column_null(spark):
    docs = [("a.json", '{"song_id":"S9","Title":"Loud","artist_id":"A9"}')]
    row = json_load.load_songs(golden.song_docs_df(spark, docs)).collect()[0]
    assert row.song_id == "S9" and row.title is None


def test_validate_json_paths(spark):
    maps = golden.json_paths_df(spark).unionByName(golden.json_paths_df(spark, golden.EVENT_KEYS[:17], "short"))
    bad_syntax = spark.createDataFrame([("odd", 1, "$.userId"), ("odd", 3, "$['x']")], maps.schema)
    got = {r.map_name: tuple(r)[1:] for r in json_load.validate_json_paths(maps.unionByName(bad_syntax)).collect()}
    assert got == {
        "events_v1": (18, True, True, True),
        "short": (17, True, True, False),
        "odd": (2, False, False, False),
    }


def test_song_files_read_from_nested_folders(spark, tmp_path):
    for path, body in golden.SONG_DOCUMENTS:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(body)
    docs = json_load.read_song_files(spark, str(tmp_path / "song_data"))
    songs = json_load.load_songs(docs).collect()
    assert sorted(r.song_id for r in songs) == ["S1", "S2", "S2", "S3"]


def test_nested_repeated_key(spark):
    paths = [f"$['{k}']" for k in golden.EVENT_KEYS]
    line = '{"userId":"9","extra":{"a":1,"a":2}}'
    got = json_load.parse_event_lines(golden.log_lines_df(spark, [line]), paths).collect()
    assert [r.reason for r in got] == ["repeated_key"]
