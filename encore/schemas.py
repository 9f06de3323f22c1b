"""Table specifications of the warehouse.

Each spec holds the Spark schema, the columns declared NOT NULL, the declared
string widths (in UTF-8 bytes), the declared key and the distribution key.
The star schema mirrors a classic song-play warehouse: staging tables hold the
raw loads, and the five star tables are filled from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    bucket_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def flat_schema(spec: str) -> T.StructType:
    """Schema from 'name type, ...' with flat types (usable without a session)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


STAGING_EVENTS = TableSpec(
    "staging_events",
    flat_schema(
        "artist string, auth string, first_name string, gender string, "
        "item_in_session int, last_name string, length double, level string, "
        "location string, method string, page string, registration bigint, "
        "session_id int, song string, status int, ts bigint, user_agent string, "
        "user_id string"
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    flat_schema(
        "song_id string, title string, year int, duration double, artist_id string, "
        "artist_name string, artist_location string, artist_latitude double, "
        "artist_longitude double"
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    flat_schema(
        "user_id string, ts string, level string, song_id string, artist_id string, "
        "session_id string, location string, user_agent string, songplay_id bigint"
    ),
    not_null=("user_id", "ts", "song_id", "artist_id", "songplay_id"),
    widths={
        "user_id": 255, "ts": 255, "level": 10, "song_id": 255, "artist_id": 255,
        "session_id": 255, "location": 255, "user_agent": 500,
    },
    key=("songplay_id",),
    bucket_key="ts",
)

USERS = TableSpec(
    "users",
    flat_schema("user_id string, first_name string, last_name string, gender string, level string"),
    not_null=("user_id",),
    widths={"user_id": 255, "first_name": 255, "last_name": 255, "gender": 10, "level": 10},
    key=("user_id",),
)

SONGS = TableSpec(
    "songs",
    flat_schema("song_id string, title string, artist_id string, year int, duration double"),
    not_null=("song_id", "artist_id"),
    widths={"song_id": 255, "title": 255, "artist_id": 255},
    key=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    flat_schema("artist_id string, name string, location string, latitude double, longitude double"),
    not_null=("artist_id",),
    widths={"artist_id": 255, "name": 255, "location": 500},
    key=("artist_id",),
)

TIME = TableSpec(
    "time",
    flat_schema(
        "ts_raw bigint, start_time timestamp_ntz, hour int, day int, week int, "
        "month int, year int, weekday int"
    ),
    not_null=("ts_raw",),
    key=("ts_raw",),
    bucket_key="ts_raw",
)

# Tables kept by the load and upsert jobs besides the seven warehouse tables.
USERS_LATEST = TableSpec(
    "users_latest",
    flat_schema("user_id string, first_name string, last_name string, gender string, level string, last_seen_ts bigint"),
    key=("user_id",),
)
LISTENER_GROUPS = TableSpec(
    "listener_groups",
    flat_schema(
        "user_id string, first_name string, last_name string, gender string, ts_null boolean, ts bigint, level string"
    ),
)
KEY_COUNTS = TableSpec(
    "key_counts", flat_schema("table_name string, key_value string, row_count bigint, repeated_since date")
)
KEY_FINDINGS = TableSpec(
    "key_findings", flat_schema("received date, finding string, table_name string, key_value string, row_count bigint")
)
EVENTS_QUARANTINE = TableSpec(
    "events_quarantine", flat_schema("file_path string, line_no bigint, line string, reason string")
)
SONGS_QUARANTINE = TableSpec("songs_quarantine", flat_schema("file_path string, body string, reason string"))
STAGING_REJECTS = TableSpec(
    "staging_rejects",
    flat_schema("table_name string, file_path string, line_no int, raw_text string, reason string"),
)
FILE_LEDGER = TableSpec("file_ledger", flat_schema("file_path string, status string, rows bigint"))

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
# Star tables in the order the build fills them: fact first, then dimensions.
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Foreign keys of the fact: (fact column, dimension table, dimension column).
FACT_REFERENCES = (
    ("song_id", "songs", "song_id"),
    ("artist_id", "artists", "artist_id"),
    ("user_id", "users", "user_id"),
    ("ts", "time", "ts_raw"),
)

# Raw input tables: the staged copies and the raw JSON text they come from.
RAW_SCHEMAS = {
    "play_log": STAGING_EVENTS.schema,
    "song_catalog": STAGING_SONGS.schema,
    "nightly_lines": flat_schema("file_path string, line_no int, line string, source string, received_at bigint"),
    "nightly_songs": flat_schema("file_path string, body string, received_at bigint"),
    "log_lines": flat_schema("file_path string, line_no int, line string"),
    "song_files": flat_schema("file_path string, body string"),
    "json_paths": flat_schema("map_name string, position int, json_path string"),
}
