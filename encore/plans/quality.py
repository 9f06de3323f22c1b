"""Data-quality views of the staging inputs: profiles, repeats, catalog rules.

These run before a load to judge the raw inputs, and after one to explain
what the star schema kept. Each is one scan plus grouped counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import fold_key, utf8_bytes
from encore.schemas import STAGING_EVENTS
from encore.sources import json_load


def staging_profile(events: DataFrame) -> DataFrame:
    """Per staging-event column: NULLs, empty strings, distinct values, longest UTF-8 value.

    Rows are turned into (column, value) pairs and equal pairs counted first, so a task
    holds each value once and by itself, not in a row as wide as the table.
    """
    texts, rows = [], []
    for field in STAGING_EVENTS.schema.fields:
        c, name = F.col(field.name), field.name
        # -0.0 and 0.0 are one value, but two texts
        texts.append((c + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else c).cast("string").alias(name))
        max_bytes = f"{name}_bytes" if isinstance(field.dataType, T.StringType) else "CAST(NULL AS INT)"
        rows.append(f"'{name}', {name}_nulls, {name}_empty, {name}_distinct, {max_bytes}")
    pairs = events.select(*texts).unpivot([], STAGING_EVENTS.columns, "column_name", "value")
    values = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = values.groupBy().pivot("column_name", STAGING_EVENTS.columns).agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty"),
        F.count("value").alias("distinct"),
        F.max(utf8_bytes("value")).alias("bytes"),
    )
    stacked = ", ".join(rows)
    return profile.selectExpr(
        f"stack({len(rows)}, {stacked}) AS (column_name, null_count, empty_count, distinct_count, max_bytes)"
    ).select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("null_count", "empty_count", "distinct_count")],
        F.col("max_bytes").cast("int"),
    )


def repeated_events_report(events: DataFrame) -> DataFrame:
    """Sets of staging events identical in all 18 columns, with their number of copies."""
    cols = STAGING_EVENTS.columns
    return (
        events.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def catalog_quality_report(songs: DataFrame) -> DataFrame:
    """Catalog rows failing each quality rule: (rule, rows_failing)."""
    basic = songs.agg(
        F.count_if(F.col("year").isNull() | (F.col("year") == 0)).alias("year_unknown"),
        F.count_if(F.col("duration").isNull() | ~(F.col("duration") > 0)).alias("duration_missing"),
        F.count_if(F.col("artist_location").isNull() | (F.btrim("artist_location", F.lit(" ")) == "")).alias(
            "location_missing"
        ),
        F.count_if(F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull()).alias(
            "coordinates_missing"
        ),
    ).selectExpr(
        "stack(4, 'year_unknown', year_unknown, 'duration_missing', duration_missing, "
        "'location_missing', location_missing, 'coordinates_missing', coordinates_missing) "
        "AS (rule, rows_failing)"
    )
    repeated = (
        songs.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_failing"))
        .select(F.lit("song_id_repeated").alias("rule"), "rows_failing")
    )
    return basic.unionByName(repeated).select("rule", F.col("rows_failing").cast("bigint"))


def release_groups(songs: DataFrame) -> DataFrame:
    """Re-released tracks: same artist, folded title and duration under several song ids."""
    rows = songs.where(
        F.col("song_id").isNotNull()
        & F.col("title").isNotNull()
        & F.col("artist_id").isNotNull()
        & F.col("duration").isNotNull()
    )
    groups = rows.groupBy("artist_id", fold_key("title").alias("title_key"), "duration").agg(
        F.array_sort(F.collect_set("song_id")).alias("song_ids"),
        F.count(F.lit(1)).alias("catalog_rows"),
    )
    return groups.where(F.size("song_ids") >= 2).select(
        "artist_id", "title_key", "duration", "song_ids", "catalog_rows"
    )


def artists_conformed(songs: DataFrame) -> DataFrame:
    """One row per artist_id: most common name and coordinates, all locations, song count."""
    rows = songs.where(F.col("artist_id").isNotNull())
    names = (
        rows.where(F.col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("artist_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("artist_name").alias("v"))).alias("m"))
        .select("artist_id", F.col("m.v").alias("name"))
    )
    coords = (
        rows.where(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull())
        .groupBy("artist_id", "artist_latitude", "artist_longitude")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("artist_id")
        .agg(
            F.min(
                F.struct(
                    (-F.col("n")).alias("neg"),
                    F.col("artist_latitude").alias("lat"),
                    F.col("artist_longitude").alias("lon"),
                )
            ).alias("m")
        )
        .select("artist_id", F.col("m.lat").alias("latitude"), F.col("m.lon").alias("longitude"))
    )
    located = F.when(
        F.col("artist_location").isNotNull() & (F.col("artist_location") != ""), F.col("artist_location")
    )
    base = rows.groupBy("artist_id").agg(
        F.array_sort(F.collect_set(located)).alias("locations"),
        F.countDistinct("song_id").alias("songs"),
    )
    return (
        base.join(names, "artist_id", "left")
        .join(coords, "artist_id", "left")
        .select("artist_id", "name", "locations", "latitude", "longitude", "songs")
    )


# The same results as SQL (DuckDB dialect).

STAGING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
    + (
        f"count(*) FILTER (WHERE {f.name} = '') AS empty_count, "
        if isinstance(f.dataType, T.StringType)
        else "CAST(0 AS BIGINT) AS empty_count, "
    )
    + f"count(DISTINCT {f.name}) AS distinct_count, "
    + (
        f"CAST(max(octet_length(encode({f.name}))) AS INTEGER) AS max_bytes "
        if isinstance(f.dataType, T.StringType)
        else "CAST(NULL AS INTEGER) AS max_bytes "
    )
    + "FROM play_log"
    for f in STAGING_EVENTS.schema.fields
)

REPEATED_EVENTS_REPORT_SQL = (
    "SELECT " + ", ".join(STAGING_EVENTS.columns) + ", count(*) AS copies FROM play_log GROUP BY ALL "
    "HAVING count(*) > 1"
)

CATALOG_QUALITY_REPORT_SQL = """
SELECT 'year_unknown' AS rule, count(*) FILTER (WHERE year IS NULL OR year = 0) AS rows_failing
FROM song_catalog
UNION ALL
SELECT 'duration_missing', count(*) FILTER (WHERE duration IS NULL OR NOT duration > 0) FROM song_catalog
UNION ALL
SELECT 'location_missing', count(*) FILTER (WHERE artist_location IS NULL OR trim(artist_location, ' ') = '')
FROM song_catalog
UNION ALL
SELECT 'coordinates_missing',
       count(*) FILTER (WHERE artist_latitude IS NULL OR artist_longitude IS NULL) FROM song_catalog
UNION ALL
SELECT 'song_id_repeated', coalesce(sum(n), 0)
FROM (SELECT song_id, count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1)
"""

RELEASE_GROUPS_SQL = """
SELECT artist_id, title_key, duration, list_sort(list(DISTINCT song_id)) AS song_ids,
       count(*) AS catalog_rows
FROM (SELECT *, lower(trim(title, ' ')) AS title_key FROM song_catalog
      WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
        AND duration IS NOT NULL)
GROUP BY 1, 2, 3
HAVING count(DISTINCT song_id) >= 2
"""

ARTISTS_CONFORMED_SQL = """
WITH rows AS (SELECT * FROM song_catalog WHERE artist_id IS NOT NULL),
names AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT artist_id, artist_name,
           row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) AS r
    FROM rows WHERE artist_name IS NOT NULL GROUP BY 1, 2) WHERE r = 1),
coords AS (
  SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude FROM (
    SELECT artist_id, artist_latitude, artist_longitude,
           row_number() OVER (PARTITION BY artist_id
                              ORDER BY count(*) DESC, artist_latitude, artist_longitude) AS r
    FROM rows WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
    GROUP BY 1, 2, 3) WHERE r = 1),
base AS (
  SELECT artist_id,
         coalesce(list_sort(list(DISTINCT artist_location)
                  FILTER (WHERE artist_location IS NOT NULL AND artist_location <> '')), []) AS locations,
         count(DISTINCT song_id) AS songs
  FROM rows GROUP BY 1)
SELECT b.artist_id, n.name, b.locations, c.latitude, c.longitude, b.songs
FROM base b LEFT JOIN names n USING (artist_id) LEFT JOIN coords c USING (artist_id)
"""


def load_reconciliation(lines: DataFrame, json_paths: DataFrame, song_docs: DataFrame) -> DataFrame:
    """Per log file: where its lines went, from raw text to song-play facts.

    lines = blank + rejected + staged; plays are staged song plays, matched those with a catalog
    song, and facts the rows they give, one per matching song. Each line is parsed once, and equal
    plays of a file are counted before they meet the catalog.
    """
    paths = json_load.checked_paths(json_paths, "events_v1", json_load.STAGING_EVENTS.schema)
    parsed = json_load.parse_records(lines, "line", paths, json_load.STAGING_EVENTS.schema)
    blank = json_load.is_blank(F.col("line"))
    fate = F.when(blank, "blank").when(F.col("reason").isNotNull(), "rejected").when(F.col("page") == "NextSong", "play").otherwise("other")
    track = [F.when(F.col("fate") == "play", F.col(c)).alias(c) for c in ("song", "artist", "length")]
    counts = parsed.withColumn("fate", fate).groupBy("file_path", "fate", *track).agg(F.count(F.lit(1)).alias("n"))
    songs, _ = json_load.quarantine_songs(song_docs)
    songs = songs.groupBy(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).agg(F.count(F.lit(1)).alias("songs"))

    def total(condition, value="n"):
        return F.coalesce(F.sum(F.when(condition, F.expr(value))), F.lit(0))

    is_play = F.col("fate") == "play"
    return counts.join(songs, ["song", "artist", "length"], "left").groupBy("file_path").agg(
        F.sum("n").alias("lines"),
        total(F.col("fate") == "blank").alias("blank"),
        total(F.col("fate") == "rejected").alias("rejected"),
        total(F.col("fate").isin("play", "other")).alias("staged"),
        total(is_play).alias("plays"),
        total(is_play & F.col("songs").isNotNull()).alias("matched"),
        total(is_play, "n * songs").alias("facts"),
    )
