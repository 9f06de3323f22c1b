"""A small hand-written input with known outputs (all rows made up for the tests)."""

from __future__ import annotations

EVENT_LINES = [
    '{"userId":"1","firstName":"Ada","lastName":"Ng","gender":"F","level":"free","page":"NextSong","song":"Tide","artist":"Kelp","length":200.5,"sessionId":10,"ts":1541289599999,"registration":1540919166796.0}',
    '{"userId":"1","firstName":"Ada","lastName":"Ng","gender":"F","level":"paid","page":"Home","song":"Tide","artist":"Kelp","length":200.5,"sessionId":10,"ts":1541289600000}',
    '{"userId":2,"firstName":"Bo","lastName":"Li","gender":"M","level":"paid","page":"NextSong","song":"Dune","artist":"Sand","length":180.25,"sessionId":20,"ts":1541289600999}',
    '{"userId":"2","firstName":"Bo","lastName":"Wu","gender":"M","level":"free","page":"NextSong","song":"Tide","artist":"Kelp","length":200.50001,"sessionId":21,"ts":1546214400000}',
    '{"userId":"","level":"free","page":"Home","sessionId":30,"ts":1546214400000}',
    '{"userId":"3","firstName":"Cy","lastName":"Oh","level":"free","page":"NextSong","song":"tide","artist":"Kelp","length":200.5,"sessionId":40,"ts":1582977600000}',
    '{"userId":"3","firstName":"Cy","lastName":"Oh","level":"paid","page":"NextSong","song":"Tide","artist":"Sand","length":200.5,"sessionId":40,"ts":1582977600000}',
    '{"userId":"4","firstName":"Di","lastName":"Fe","level":"paid","page":"NextSong","song":"Mist","artist":"Kelp","length":null,"sessionId":50,"ts":1609459200000}',
    '{"userId":"4","firstName":"Di","lastName":"Fe","level":null,"page":"Home","sessionId":51,"ts":1710037800000}',
]

SONG_DOCUMENTS = [
    ("song_data/A/B/C/S1.json", '{"song_id":"S1","title":"Tide","year":2001,"duration":200.5,"artist_id":"A1","artist_name":"Kelp","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"extra":1}'),
    ("song_data/A/B/D/S2.json", '{"song_id":"S2","title":"Dune","year":0,"duration":180.25,"artist_id":"A2","artist_name":"Sand","artist_location":""}'),
    ("song_data/A/C/D/S2b.json", '{\n  "song_id":"S2","title":"Dune","year":0,"duration":180.25,\n  "artist_id":"A2","artist_name":"Sand","artist_location":""\n}'),
    ("song_data/B/B/C/S3.json", '{"song_id":"S3","title":"Mist","year":2005,"duration":null,"artist_id":"A1","artist_name":"Kelp","artist_location":"Bergen"}'),
]

# Path map: staging column i is filled from path i.
EVENT_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]


def log_lines_df(spark, lines=EVENT_LINES, file_path="log_data/2018/11/golden.json"):
    rows = [(file_path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def json_paths_df(spark, keys=EVENT_KEYS, map_name="events_v1"):
    rows = [(map_name, i + 1, f"$['{k}']") for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "map_name string, position int, json_path string")


def song_docs_df(spark, docs=SONG_DOCUMENTS):
    return spark.createDataFrame(docs, "file_path string, body string")


# Calendar rows: ts_raw -> (start_time, hour, day, week, month, year, weekday).
CALENDAR = {
    -1500: ("1969-12-31 23:59:59", 23, 31, 1, 12, 1969, 3),
    0: ("1970-01-01 00:00:00", 0, 1, 1, 1, 1970, 4),
    1541289599999: ("2018-11-03 23:59:59", 23, 3, 44, 11, 2018, 6),
    1541289600000: ("2018-11-04 00:00:00", 0, 4, 44, 11, 2018, 0),
    1541289600999: ("2018-11-04 00:00:00", 0, 4, 44, 11, 2018, 0),
    1546214400000: ("2018-12-31 00:00:00", 0, 31, 1, 12, 2018, 1),
    1582977600000: ("2020-02-29 12:00:00", 12, 29, 9, 2, 2020, 6),
    1609459200000: ("2021-01-01 00:00:00", 0, 1, 53, 1, 2021, 5),
    1710037800000: ("2024-03-10 02:30:00", 2, 10, 10, 3, 2024, 0),
}
