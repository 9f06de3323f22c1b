"""A folder of Parquet tables with a commit log: atomic appends, replaces and resets.

Layout under ``root``::

    <table>/batch-<id>/part-*.parquet   data of one append (or one replace)
    _commits/<seq>-<id>/part-*.json     commit records, one folder per commit

A batch is written first and becomes part of its table only when a commit
record naming it is written. A batch that was being written when a job died
is never named and stays invisible, so a restarted job can simply redo it.
A commit may name several tables (for example a load and its ledger), which
then change together. Resets and drops are commit records too: earlier
batches are left in place and ignored, never deleted.

Commit records carry an optional ``tag``: a step of a resumable job records
its tag, and on restart ``committed(tag)`` tells it to skip the step. Records
also carry the batch's row count and largest generated id, so sizes and the
next id of a table come from the log without scanning data.

A batch can also be taken out again (``remove``), in the same commit as what
takes its place: single rows are erased by rewriting the files that hold them
(:meth:`Warehouse.without`), and a table kept in buckets by a hash of its key
has only the buckets replaced that a merge touched (:meth:`Warehouse.replace_buckets`).

All data is written and read by Spark; the driver only reads the commit log,
whose size grows with the number of commits, not with the data. One writer
per warehouse at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import TableSpec

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("schema_json", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Entry:
    """One table change of a commit."""

    action: str  # 'create', 'drop', 'append', 'replace' or 'remove' (one batch)
    table_name: str
    batch: str | None = None
    rows: int = 0
    max_id: int | None = None
    schema_json: str | None = None


def _within(file: str, batch: str) -> bool:
    """Whether a data file belongs to a batch; the batches' names are unique."""
    name = batch[batch.rindex("batch-"):]
    own = file[file.rindex("batch-"):]
    return own == name or own.startswith(f"{name}/")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the warehouse at ``root``; ``new=True`` for a folder known to be empty."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_cache: list | None = [] if new else None
        self._written: list[str] = []  # batches this object wrote, which it may delete
        #: Data files of earlier sessions that no table uses since rows were removed.
        self.obsolete: list[str] = []

    # Commit log ---------------------------------------------------------------

    def _log(self) -> list:
        if self._log_cache is None:
            path = f"{self.root}/_commits"
            try:
                df = self.spark.read.schema(COMMIT_SCHEMA).json(f"{path}/*")
                self._log_cache = sorted(df.collect(), key=lambda r: r["seq"])
            except Exception as exc:  # no commit yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._log_cache = []
        return self._log_cache

    def commit(self, entries: list[Entry], tag: str | None = None) -> None:
        """Write one commit record naming ``entries``; they take effect together."""
        log = self._log()
        seq = (log[-1]["seq"] + 1) if log else 0
        rows = [
            (seq, tag, e.action, e.table_name, e.batch, int(e.rows), e.max_id, e.schema_json)
            for e in entries
        ]
        record = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        record.coalesce(1).write.json(f"{self.root}/_commits/{seq:012d}-{uuid.uuid4().hex[:8]}")
        # Single writer: the log is now what we had plus what we just wrote.
        self._log_cache = log + [T.Row(**dict(zip(COMMIT_SCHEMA.fieldNames(), r))) for r in rows]

    def tags(self) -> set[str]:
        """Tags of the commits that still hold: dropping a table voids those that filled it."""
        dropped = {r["table_name"]: r["seq"] for r in self._log() if r["action"] == "drop"}
        return {r["tag"] for r in self._log() if r["tag"] and r["seq"] >= dropped.get(r["table_name"], -1)}

    def committed(self, tag: str) -> bool:
        return tag in self.tags()

    def _state(self, name: str):
        """(exists, schema, batches, rows, max_id) of a table from the commit log."""
        exists, schema, batches, rows, max_id = False, None, [], 0, None
        for r in self._log():
            if r["table_name"] != name:
                continue
            if r["action"] == "create":
                if not exists:
                    exists, schema, batches, rows, max_id = True, r["schema_json"], [], 0, None
            elif r["action"] == "drop":
                exists, schema, batches, rows, max_id = False, None, [], 0, None
            elif r["action"] == "remove" and exists:
                batches.remove(r["batch"])
                rows -= r["rows"] or 0
            elif r["action"] in ("append", "replace") and exists:
                if r["action"] == "replace":
                    batches, rows, max_id = [], 0, None
                if r["batch"] is not None:
                    batches.append(r["batch"])
                rows += r["rows"] or 0
                if r["max_id"] is not None:
                    max_id = r["max_id"] if max_id is None else max(max_id, r["max_id"])
        return exists, schema, batches, rows, max_id

    # Tables -----------------------------------------------------------------------

    def create_tables(self, specs: list[TableSpec], tag: str | None = None) -> None:
        """Create each table unless it exists (existing rows are kept)."""
        entries = [
            Entry("create", s.name, schema_json=s.schema.json())
            for s in specs
            if not self.exists(s.name)
        ]
        if entries:
            self.commit(entries, tag)

    def drop_tables(self, names: list[str], tag: str | None = None) -> None:
        """Drop each table if it exists."""
        entries = [Entry("drop", n) for n in names if self.exists(n)]
        if entries:
            self.commit(entries, tag)

    def reset(self, specs: list[TableSpec], tag: str | None = None) -> None:
        """Drop and recreate ``specs`` as empty tables, in one commit."""
        entries = [Entry("drop", s.name) for s in specs if self.exists(s.name)]
        entries += [Entry("create", s.name, schema_json=s.schema.json()) for s in specs]
        self.commit(entries, tag)

    def exists(self, name: str) -> bool:
        return self._state(name)[0]

    def schema(self, name: str) -> T.StructType:
        exists, schema_json, *_ = self._state(name)
        if not exists:
            raise KeyError(f"table {name!r} does not exist")
        return T.StructType.fromJson(json.loads(schema_json))

    def read(self, name: str) -> DataFrame:
        """The committed rows of a table."""
        exists, _, batches, _, _ = self._state(name)
        if not exists:
            raise KeyError(f"table {name!r} does not exist")
        schema = self.schema(name)
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*batches)

    def batches(self, name: str) -> list[str]:
        """Paths of the committed batches of a table, oldest first."""
        return list(self._state(name)[2])

    def row_count(self, name: str) -> int:
        return self._state(name)[3]

    def next_id(self, name: str) -> int:
        max_id = self._state(name)[4]
        return 0 if max_id is None else max_id + 1

    def batch_rows(self, entry: Entry) -> DataFrame:
        """The rows of a batch, committed or not."""
        schema = self.schema(entry.table_name)
        if entry.batch is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(entry.batch)

    def _conformed(self, name: str) -> list[Column]:
        return [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(name).fields]

    def write_batch(
        self, name: str, df: DataFrame, id_column: str | None = None, by_position: bool = False
    ) -> Entry:
        """Write ``df`` as a new, not yet committed batch of table ``name``.

        Rows are conformed to the table's schema by column name, or with
        ``by_position`` column by column in order, as ``INSERT INTO t SELECT``
        does; values are cast to the declared types. The row count (and the
        largest ``id_column`` value) are observed during the same write.
        """
        schema = self.schema(name)
        if by_position:
            if len(df.columns) != len(schema.fields):
                raise ValueError(f"{name}: {len(df.columns)} columns for {len(schema.fields)}")
            sources = [F.col(f"`{c}`") for c in df.columns]
        else:
            sources = [F.col(f.name) for f in schema.fields]
        conformed = df.select([c.cast(f.dataType).alias(f.name) for c, f in zip(sources, schema.fields)])
        metrics = [F.count(F.lit(1)).alias("rows")]
        if id_column:
            metrics.append(F.max(id_column).alias("max_id"))
        obs = Observation(f"batch_{uuid.uuid4().hex[:8]}")
        path = f"{self.root}/{name}/batch-{uuid.uuid4().hex}"
        self._written.append(path)
        conformed.observe(obs, *metrics).write.parquet(path)
        got = obs.get
        rows = int(got.get("rows") or 0)
        max_id = got.get("max_id") if id_column else None
        return Entry("append", name, path, rows, None if max_id is None else int(max_id))

    def write_split(
        self,
        df: DataFrame,
        accepted: Column,
        into: str,
        rejects: str,
        raw_columns: tuple[str, ...] = (),
        id_column: str | None = None,
    ) -> tuple[Entry, Entry]:
        """Write the rows of ``df`` for two tables in one pass, uncommitted.

        Rows where ``accepted`` is true are bound for table ``into``, the others
        for ``rejects``. Both sides are written by one job as one folder
        partitioned by the flag, so the input is computed once; each table
        reads only its own columns from its side. ``raw_columns`` (such as
        the raw text of a record) are kept for rejected rows only.
        """
        names = list(dict.fromkeys(self.schema(into).fieldNames() + self.schema(rejects).fieldNames()))
        flag = F.coalesce(accepted, F.lit(False))
        cols = [
            (F.when(~flag, F.col(n)) if n in raw_columns else F.col(n)).alias(n) for n in names
        ]
        obs = Observation(f"split_{uuid.uuid4().hex[:8]}")
        path = f"{self.root}/_split/batch-{uuid.uuid4().hex}"
        out = df.select(*cols, flag.alias("_accepted"))
        metrics = [F.count_if("_accepted").alias("good"), F.count_if(~F.col("_accepted")).alias("bad")]
        if id_column:
            metrics.append(F.max(F.when(F.col("_accepted"), F.col(id_column))).alias("max_id"))
        out.observe(obs, *metrics).write.partitionBy("_accepted").parquet(path)
        got = obs.get
        good, bad = int(got.get("good") or 0), int(got.get("bad") or 0)
        max_id = got.get("max_id") if id_column else None
        return (
            Entry("append", into, f"{path}/_accepted=true" if good else None, good,
                  None if max_id is None else int(max_id)),
            Entry("append", rejects, f"{path}/_accepted=false" if bad else None, bad),
        )

    def committed_rows(self, tag: str, name: str) -> int:
        """Rows that the commit tagged ``tag`` added to table ``name``."""
        return sum((r["rows"] or 0) for r in self._log() if r["tag"] == tag and r["table_name"] == name)

    def append(
        self,
        name: str,
        df: DataFrame,
        tag: str | None = None,
        id_column: str | None = None,
        by_position: bool = False,
    ) -> int:
        """Append ``df`` to table ``name`` atomically; returns the rows appended.

        With a ``tag`` already in the log, nothing is written and the recorded
        row count is returned, which makes re-running a step harmless.
        """
        if tag is not None and self.committed(tag):
            return self.committed_rows(tag, name)
        entry = self.write_batch(name, df, id_column, by_position)
        self.commit([entry], tag)
        return entry.rows

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> int:
        """Replace all rows of table ``name`` atomically with ``df``."""
        if tag is not None and self.committed(tag):
            return self.row_count(name)
        entry = self.write_batch(name, df)
        self.commit([Entry("replace", name, entry.batch, entry.rows, entry.max_id)], tag)
        return entry.rows

    # Single rows and buckets ----------------------------------------------------------

    def located(self, name: str) -> DataFrame:
        """The committed rows with the place of each: its file and its number there."""
        place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
        if not self._state(name)[2]:
            return self.read(name).select("*", F.lit("").alias("_file"), F.lit(0).cast("bigint").alias("_row"))
        return self.read(name).select("*", *place)

    def without(self, name: str, places: DataFrame) -> tuple[list[Entry], list[str]]:
        """Write table ``name`` anew without the rows at ``places`` (``_file``, ``_row``), uncommitted.

        Only files that hold such a row are rewritten. Returns what to commit and
        the files that are obsolete afterwards. The driver sees one row per file.
        """
        scratch = f"{self.root}/_scratch/places-{uuid.uuid4().hex}"
        places.select("_file", "_row").distinct().write.parquet(scratch)
        places = self.spark.read.schema("_file string, _row bigint").parquet(scratch)
        gone = {r["_file"] for r in places.select("_file").distinct().collect()}
        if not gone:
            return [], []
        batches = [b for b in self._state(name)[2] if any(_within(f, b) for f in gone)]
        stored = self.spark.read.schema(self.schema(name)).parquet(*batches)
        sizes = stored.groupBy(F.col("_metadata.file_path").alias("_file")).count().collect()
        sizes = {r["_file"]: r["count"] for r in sizes}
        entries = [
            Entry("remove", name, b, sum(n for f, n in sizes.items() if _within(f, b))) for b in batches
        ]
        entries += [Entry("append", name, f, n) for f, n in sizes.items() if f not in gone]
        touched = self.spark.read.schema(self.schema(name)).parquet(*gone).select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
        )
        # Places take little room on disk but much in memory, where each has its file's whole path:
        # files get short numbers, and no task holds all places.
        numbers = F.broadcast(self.spark.createDataFrame(list(enumerate(gone)), "_number int, _file string"))
        places = places.join(numbers, "_file").select("_number", "_row").hint("merge")
        kept = touched.join(numbers, "_file").drop("_file").join(places, ["_number", "_row"], "left_anti")
        entries.append(self.write_batch(name, kept))
        return entries, list(gone)

    def delete_obsolete(self, files: list[str]) -> None:
        """Delete data files that no committed table uses any more.

        Only files that this object wrote itself are deleted. The others are
        listed in ``obsolete``, for whoever looks after the folder.
        """
        for file in files:
            if not any(_within(file, b) for b in self._written):
                self.obsolete.append(file)
                continue
            jvm = self.spark._jvm
            path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, False)

    def buckets(self, name: str) -> dict[int, str]:
        """Batch of each bucket of a table written by :meth:`replace_buckets`."""
        return {int(b.rsplit("=", 1)[1]): b for b in self._state(name)[2]}

    def replace_buckets(self, name: str, rows: DataFrame, bucket: Column) -> list[Entry]:
        """Write ``rows`` by ``bucket``, uncommitted; each bucket they fill replaces the stored one."""
        path = f"{self.root}/{name}/batch-{uuid.uuid4().hex}"
        self._written.append(path)
        by_bucket = rows.select(*self._conformed(name), bucket.cast("int").alias("_bucket"))
        by_bucket.repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        sizes = self.spark.read.schema("_bucket int").parquet(path).groupBy("_bucket").count().collect()
        old = self.buckets(name)
        known = {r["batch"]: r["rows"] for r in self._log() if r["table_name"] == name}
        entries = []
        for size in sizes:
            k = size["_bucket"]
            if k in old:
                entries.append(Entry("remove", name, old[k], known[old[k]]))
            entries.append(Entry("append", name, f"{path}/_bucket={k}", size["count"]))
        return entries

    def register_views(self, names: list[str] | None = None, prefix: str = "") -> list[str]:
        """Expose committed tables as temporary views for ``spark.sql``.

        Views are snapshots: they name the batches committed when they were
        registered.
        """
        names = names or sorted({r["table_name"] for r in self._log() if self.exists(r["table_name"])})
        for name in names:
            self.read(name).createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{n}" for n in names]

    def publish(self, names: list[str]) -> None:
        """Make committed tables readable under their names by all sessions of the catalog.

        Each becomes a stored view of the batches committed now, so uncommitted and replaced rows
        stay hidden. Publish again after a load to show its rows.
        """
        for name in names:
            _, _, batches, _, _ = self._state(name)
            columns = ", ".join(f"`{c}`" for c in self.schema(name).names)
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema(name))
            parts = [f"SELECT {columns} FROM parquet.`{b}`" for b in batches] or [f"SELECT {empty} WHERE false"]
            self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {' UNION ALL '.join(parts)}")

    def table_sizes(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) for each table, from the commit log."""
        rows = [(n, self.row_count(n)) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")
