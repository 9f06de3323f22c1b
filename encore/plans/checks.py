"""Constraint reports over the star tables (declared NOT NULL, widths, keys)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.constraints import duplicate_keys, violation_counts
from encore.schemas import FACT_REFERENCES, STAR_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared NOT NULL column: (table_name, column_name, violations)."""
    frames = []
    for spec in STAR_TABLES:
        counts = violation_counts(star[spec.name], not_null=spec.not_null)
        frames.append(counts.select(F.lit(spec.name).alias("table_name"), "column_name", "violations"))
    return _union(frames)


def check_varchar_width(star: dict[str, DataFrame]) -> DataFrame:
    """Over-long strings per declared width, in UTF-8 bytes."""
    frames = []
    for spec in STAR_TABLES:
        if not spec.widths:
            continue
        counts = violation_counts(star[spec.name], widths=spec.widths)
        frames.append(
            counts.select(F.lit(spec.name).alias("table_name"), "column_name", "max_bytes", "violations")
        )
    return _union(frames)


def check_unique_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values occurring more than once: (table_name, key_value, row_count)."""
    frames = []
    for spec in STAR_TABLES:
        dups = duplicate_keys(star[spec.name], spec.key[0])
        frames.append(dups.select(F.lit(spec.name).alias("table_name"), "key_value", "row_count"))
    return _union(frames)


def check_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Fact key values with no row in the referenced dimension: (fk_column, key_value, row_count).

    The fact is read once: its four key columns are unpivoted into
    (fk_column, key_value) rows and counted per key, then anti-joined with
    the dimension keys tagged the same way.
    """
    fact_keys = star["songplays"].select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(fc).alias("fk_column"), F.col(fc).cast("string").alias("key_value"))
                    for fc, _, _ in FACT_REFERENCES
                ]
            )
        ).alias("k")
    ).select("k.*")
    counts = (
        fact_keys.where(F.col("key_value").isNotNull())
        .groupBy("fk_column", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    dim_keys = _union(
        [
            star[dim].select(F.lit(fc).alias("fk_column"), F.col(dc).cast("string").alias("key_value"))
            for fc, dim, dc in FACT_REFERENCES
        ]
    ).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(dim_keys, ["fk_column", "key_value"], "left_anti")


# The same results as SQL (DuckDB dialect) over play_log, song_catalog and the views songplays
# and users, which hold the rows of their builders.

def _star_ctes() -> str:
    from encore.plans import star

    return (
        f"WITH songs AS ({star.DIM_SONGS_SQL}),\n"
        f"artists AS ({star.DIM_ARTISTS_SQL}),\n\"time\" AS ({star.DIM_TIME_SQL})\n"
    )


def _q(name: str) -> str:
    return f'"{name}"'


CHECK_NOT_NULL_SQL = _star_ctes() + "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {_q(s.name)}"
    for s in STAR_TABLES
    for c in s.not_null
)

CHECK_VARCHAR_WIDTH_SQL = _star_ctes() + "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {n} AS max_bytes, "
    f"count(*) FILTER (WHERE octet_length(encode({c})) > {n}) AS violations FROM {_q(s.name)}"
    for s in STAR_TABLES
    for c, n in s.widths.items()
)

# Fact ids are unique by construction, so songplays never appears here.
CHECK_UNIQUE_KEYS_SQL = _star_ctes() + "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST({s.key[0]} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM {_q(s.name)} WHERE {s.key[0]} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"
    for s in STAR_TABLES
    if s.name != "songplays"
)

CHECK_FOREIGN_KEYS_SQL = _star_ctes() + "\nUNION ALL\n".join(
    f"SELECT '{fc}' AS fk_column, CAST({fc} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM songplays WHERE {fc} IS NOT NULL AND CAST({fc} AS VARCHAR) NOT IN "
    f"(SELECT CAST({dc} AS VARCHAR) FROM {_q(dim)} WHERE {dc} IS NOT NULL) GROUP BY 2"
    for fc, dim, dc in FACT_REFERENCES
)
