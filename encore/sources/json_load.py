"""Typed loading of raw JSON text into the staging tables.

Two layouts are supported:

* event logs: one JSON object per line, mapped to columns through a path map
  (path *i* fills staging column *i*), like a bulk JSON load with a jsonpaths
  file;
* song documents: one JSON object per document, possibly spread over several
  lines, whose keys fill the columns of the same name.

Parsing stays inside Spark SQL: every document is parsed once into a VARIANT
(``try_parse_json``) and each column is extracted with ``variant_get``.
Values are checked rather than coerced: a JSON string in a number column, a
fraction or overflow in an integer column, or a text that is not exactly one
complete JSON object makes the record bad. The strict loaders fail the whole
load on the first bad record; the quarantine loaders return a ``reason`` per
record instead, so bad records can be set aside.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import STAGING_EVENTS, STAGING_SONGS

NOT_JSON = "not_json"
REPEATED_KEY = "repeated_key"
BAD_VALUE = "bad_value"

# A usable path names one top-level key: $['name'] with a non-empty name.
PATH_PATTERN = r"^\$\['([^']+)'\]$"

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


class PathMapError(ValueError):
    """A path map does not fit the table it is meant to load."""


def key_path(name: str) -> str:
    return f"$['{name}']"


def is_blank(text: Column) -> Column:
    """Lines of only white space carry no record and are skipped."""
    return F.coalesce(F.regexp_like(text, F.lit(r"^\s*$")), F.lit(True))


def _is_numeric(kind: Column) -> Column:
    # `kind` is schema_of_variant of a value: BIGINT, DECIMAL(3,2), STRING, OBJECT<...>, VOID ...
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _typed(value: Column, kind: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(converted value, bad flag) for one VARIANT field, its type name and target type.

    Each field is read from the VARIANT once: integers go through one exact
    decimal read (so 1541289599999.0 is accepted and 1.5 is not) and a range-
    checked cast. A JSON string is bad in a number column, even if it holds a
    number.
    """
    present = value.isNotNull() & (kind != "VOID")
    numeric = _is_numeric(kind)
    if isinstance(data_type, T.StringType):
        # very large numbers and exponents are read as doubles: write them as digits
        digits = F.try_variant_get(value, "$", "decimal(38,0)").cast("string")
        plain = F.try_variant_get(value, "$", "string")
        out = F.when(kind == "DOUBLE", F.coalesce(digits, plain)).otherwise(plain)
        bad = present & (kind.startswith("OBJECT") | kind.startswith("ARRAY"))
        return out, bad
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        exact = F.try_variant_get(value, "$", "decimal(38,9)")
        target = "int" if isinstance(data_type, T.IntegerType) else "bigint"
        # a fraction too small for that read still shows in the number's text
        whole = (exact == F.floor(exact)) & (
            ~kind.startswith("DECIMAL") | F.try_variant_get(value, "$", "string").rlike(r"^-?[0-9]+(\.0*)?$")
        )
        out = F.when(numeric & whole, exact.try_cast(target))
        return out, present & out.isNull()
    if isinstance(data_type, T.DoubleType):
        out = F.when(numeric, F.try_variant_get(value, "$", "double"))
        return out, present & out.isNull()
    raise TypeError(f"unsupported column type {data_type}")


def _with_marker(text: Column) -> tuple[Column, str]:
    marker = uuid.uuid4().hex
    return F.concat(F.lit("["), text, F.lit(f',"{marker}"]')), marker


def _complete_object(text: Column) -> Column:
    """True when the text is exactly one complete JSON object.

    Readers stop at the end of the first value and ignore what follows. In an
    array that ends with a marker, the marker is only reached, as the second
    value, if the text is one value and nothing else.
    """
    marked, marker = _with_marker(text)
    return F.coalesce(
        (F.json_array_length(marked) == 2)
        & (F.get_json_object(marked, "$[1]") == marker)
        & F.regexp_like(text, F.lit(r"^\s*\{")),
        F.lit(False),
    )


def _stage_metrics(df: DataFrame, label: str) -> DataFrame:
    """Record the row count passing this point of the parse as an observed metric.

    Besides the metric, ``observe`` ends a generated-code stage, which keeps
    each stage of the 18-column conversion well under the JVM's 64 KB method
    limit instead of fusing every field extraction into one method.
    """
    return df.observe(f"{label}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def parse_records(df: DataFrame, text_col: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Parse ``text_col`` of every row into the typed columns of ``schema``.

    Keeps the input columns and adds the typed columns plus ``reason``: NULL
    for a good record, else 'not_json', 'repeated_key' or 'bad_value'.
    Blank texts are not filtered here.

    A good record is parsed once: the text is parsed as the first value of a
    VARIANT array that ends with a marker, and must be one object followed by
    that marker (trailing text would otherwise be dropped silently). Only texts that fail
    to parse are read again, to tell a repeated key from broken JSON. Each
    field is then extracted once, its JSON type read once, and converted.
    """
    if len(paths) != len(schema.fields):
        raise PathMapError(f"{len(paths)} paths for {len(schema.fields)} columns")
    n = len(paths)
    text = F.col(text_col)
    marked, marker = _with_marker(text)
    wrapped = F.try_parse_json(marked)
    parsed = df.select(*df.columns, wrapped.alias("_w"), F.regexp_like(text, F.lit(r"^\s*\{")).alias("_obj"))
    single = (
        F.col("_w").isNotNull()
        & F.coalesce(F.col("_obj"), F.lit(False))
        & F.coalesce(F.try_variant_get("_w", "$[1]", "string") == marker, F.lit(False))
        & F.try_variant_get("_w", "$[2]", "variant").isNull()
    )
    # A text that is one complete object to a plain JSON reader but that the
    # VARIANT parser refuses repeats a key (at some depth). Only texts that
    # did not parse are read this second time.
    repeated = F.col("_w").isNull() & _complete_object(text)
    parsed = parsed.select(
        *df.columns,
        F.when(single, F.try_variant_get("_w", "$[0]", "variant")).alias("_v"),
        F.coalesce(repeated, F.lit(False)).alias("_repeated"),
    )
    fields = parsed.select(
        *df.columns,
        "_repeated",
        F.col("_v").isNull().alias("_unparsed"),
        *[F.try_variant_get(F.col("_v"), path, "variant").alias(f"_c{i}") for i, path in enumerate(paths)],
    )
    fields = _stage_metrics(fields, "json_fields")
    kinds = fields.select("*", *[F.schema_of_variant(f"_c{i}").alias(f"_s{i}") for i in range(n)])
    kinds = _stage_metrics(kinds, "json_kinds")
    converted = []
    for i, field in enumerate(schema.fields):
        value, bad = _typed(F.col(f"_c{i}"), F.col(f"_s{i}"), field.dataType)
        converted += [value.alias(field.name), F.coalesce(bad, F.lit(False)).alias(f"_b{i}")]
    typed = kinds.select(*df.columns, "_repeated", "_unparsed", *converted)
    typed = _stage_metrics(typed, "json_typed")
    any_bad = F.greatest(*[F.col(f"_b{i}") for i in range(n)])
    reason = (
        F.when(F.col("_repeated"), F.lit(REPEATED_KEY))
        .when(F.col("_unparsed"), F.lit(NOT_JSON))
        .when(any_bad, F.lit(BAD_VALUE))
    )
    return typed.select(*df.columns, *[f.name for f in schema.fields], reason.alias("reason"))


def _fail_on_bad(parsed: DataFrame, where: Column) -> DataFrame:
    # A filter that raises on the first bad record: a load that consumes all
    # rows either sees only good records or fails as a whole.
    message = F.concat(F.lit("bad JSON record ("), F.col("reason"), F.lit(") at "), where)
    return parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))


# Path maps -----------------------------------------------------------------------

def map_paths(json_paths: DataFrame, map_name: str) -> list[str]:
    """The ordered paths of one map (a few rows; brought to the driver to plan the load)."""
    rows = (
        json_paths.where(F.col("map_name") == map_name)
        .select("position", "json_path")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [(r["position"], r["json_path"]) for r in rows]


def checked_paths(json_paths: DataFrame, map_name: str, schema: T.StructType) -> list[str]:
    """Paths of ``map_name`` after checking count, positions and syntax against ``schema``."""
    entries = map_paths(json_paths, map_name)
    n = len(schema.fields)
    if len(entries) != n:
        raise PathMapError(f"map {map_name!r} has {len(entries)} paths; the table has {n} columns")
    if [p for p, _ in entries] != list(range(1, n + 1)):
        raise PathMapError(f"map {map_name!r} positions are not 1..{n}")
    bad = [path for _, path in entries if path is None or not re.match(PATH_PATTERN, path)]
    if bad:
        raise PathMapError(f"map {map_name!r} has unusable paths: {bad[:3]}")
    return [path for _, path in entries]


def validate_json_paths(json_paths: DataFrame, n_columns: int = len(STAGING_EVENTS.schema.fields)) -> DataFrame:
    """Per map: path count, positions exactly 1..count, path syntax, and overall usability."""
    per_map = json_paths.groupBy("map_name").agg(
        F.count(F.lit(1)).cast("int").alias("path_count"),
        F.countDistinct("position").alias("_distinct"),
        F.min("position").alias("_min"),
        F.max("position").alias("_max"),
        F.count_if(F.col("position").isNull()).alias("_null_pos"),
        F.bool_and(F.coalesce(F.regexp_like("json_path", F.lit(PATH_PATTERN)), F.lit(False))).alias("paths_ok"),
    )
    positions_ok = (
        (F.col("_null_pos") == 0)
        & (F.col("_distinct") == F.col("path_count"))
        & (F.col("_min") == 1)
        & (F.col("_max") == F.col("path_count"))
    )
    return per_map.select(
        "map_name",
        "path_count",
        positions_ok.alias("positions_ok"),
        "paths_ok",
        ((F.col("path_count") == n_columns) & positions_ok & F.col("paths_ok")).alias("usable"),
    )


# Event logs ----------------------------------------------------------------------

def parse_event_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Non-blank log lines with their typed staging columns and a reason (NULL = good)."""
    return parse_records(
        lines.where(~is_blank(F.col("line"))), "line", paths, STAGING_EVENTS.schema
    )


def read_event_logs(spark, root: str) -> DataFrame:
    """Event log lines from a folder tree of text files: (file_path, line_no, line).

    Only a line feed ends a line. Large files are split among tasks, so lines are
    counted per piece first, and a line's number is its place in its piece after
    the lines of all earlier pieces of the file.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    lines = text.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
    )
    # Ids rise by one from line to line within a piece. One row per piece is windowed.
    pieces = lines.groupBy("file_path", "_piece").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return lines.join(pieces, ["file_path", "_piece"]).select(
        "file_path", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "line"
    )


def read_path_document(spark, path: str, map_name: str = "events_v1") -> DataFrame:
    """A path-mapping document, ``{"jsonpaths": [...]}``, as rows (map_name, position, json_path)."""
    document = spark.read.text(path, wholetext=True)
    paths = F.from_json("value", "jsonpaths array<string>")["jsonpaths"]
    return document.select(F.lit(map_name).alias("map_name"), F.posexplode(paths).alias("k", "json_path")).select(
        "map_name", (F.col("k") + 1).alias("position"), "json_path"
    )


def checked_event_lines(lines: DataFrame, json_paths: DataFrame, map_name: str = "events_v1") -> DataFrame:
    """Non-blank log lines with their own and the staging columns; any bad line fails the load.

    The path map is checked first, before any log line is read.
    """
    paths = checked_paths(json_paths, map_name, STAGING_EVENTS.schema)
    parsed = parse_event_lines(lines, paths)
    where = F.concat_ws(":", F.col("file_path"), F.col("line_no").cast("string"))
    return _fail_on_bad(parsed, where).drop("reason")


def load_events(lines: DataFrame, json_paths: DataFrame, map_name: str = "events_v1") -> DataFrame:
    """Strict load of log lines into staging-event rows; any bad line fails the load."""
    return checked_event_lines(lines, json_paths, map_name).select(*STAGING_EVENTS.columns)


def quarantine_events(lines: DataFrame, json_paths: DataFrame, map_name: str = "events_v1"):
    """(good staging rows, bad lines with reasons) from one parse of the log lines."""
    paths = checked_paths(json_paths, map_name, STAGING_EVENTS.schema)
    parsed = parse_event_lines(lines, paths)
    good = parsed.where(F.col("reason").isNull()).select(*STAGING_EVENTS.columns)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return good, bad


# Song documents --------------------------------------------------------------------

SONG_PATHS = [key_path(f.name) for f in STAGING_SONGS.schema.fields]
#: Most tasks for each core that read a folder of song files.
FILE_TASKS = 32


def parse_song_documents(docs: DataFrame) -> DataFrame:
    """Song documents with their typed staging columns and a reason (NULL = good)."""
    return parse_records(docs, "body", SONG_PATHS, STAGING_SONGS.schema)


def load_songs(docs: DataFrame) -> DataFrame:
    """Strict load of song documents (file_path, body); any bad document fails the load.

    A number written as a JSON string (``"year": "2001"``) is a bad value.
    """
    parsed = parse_song_documents(docs)
    return _fail_on_bad(parsed, F.col("file_path")).select(*STAGING_SONGS.columns)


def quarantine_songs(docs: DataFrame):
    """(good staging rows, bad documents with reasons) from one parse."""
    parsed = parse_song_documents(docs)
    good = parsed.where(F.col("reason").isNull()).select(*STAGING_SONGS.columns)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "body", "reason")
    return good, bad


def read_song_files(spark, root: str) -> DataFrame:
    """Song documents from a folder tree of one-object files: (file_path, body).

    Each file is read whole, so pretty-printed objects stay one document;
    nested folders are searched recursively. The files are small: a task reads many
    of them, so that a load doesn't write about as many files as it reads.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
        .coalesce(FILE_TASKS * spark.sparkContext.defaultParallelism)
    )


def song_files_key_drift(docs: DataFrame) -> DataFrame:
    """Top-level keys of well-formed song documents, files carrying each, and whether expected."""
    keys = docs.where(_complete_object(F.col("body"))).select(
        "file_path", F.explode(F.array_distinct(F.json_object_keys("body"))).alias("key")
    )
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("files")).select(
        "key", "files", F.col("key").isin(*STAGING_SONGS.columns).alias("expected")
    )
