"""Generated surrogate keys (an IDENTITY column re-expressed for Spark).

Ids are ``start + monotonically_increasing_id()``: unique and non-negative,
computed inside the tasks that produce the rows, with no shuffle and no single
partition. They are not dense. Appends pass ``start = max(stored id) + 1`` so
every id of a later batch exceeds every id of an earlier one.

Because the id of a row depends on its partition and position, the DataFrame
carrying ids must be materialised once (written, or checkpointed) before it is
read twice; the warehouse writes it in the same job that computes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_identity(df: DataFrame, name: str, start: int | Column = 0) -> DataFrame:
    """Append a unique, non-negative bigint column ``name`` starting at ``start``."""
    base = start if isinstance(start, Column) else F.lit(int(start)).cast("bigint")
    return df.withColumn(name, base + F.monotonically_increasing_id())


def next_identity(df: DataFrame, name: str) -> int:
    """The first id an append to ``df`` may use: max(id) + 1, or 0 when empty."""
    row = df.agg(F.max(name).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def with_dense_identity(
    df: DataFrame, name: str, start: int = 0, order: list[str] | None = None
) -> DataFrame:
    """Append ids ``start, start + 1, ...`` without gaps, in the order of ``order``.

    The rows are range-partitioned and sorted on ``order`` (all columns by
    default, NULLs first), checkpointed so every later step sees the same
    partitions, and counted per partition; each partition's offset is the
    running total of the counts before it. Only one row per partition ever
    reaches a single task, so no partition holds more than its share of rows.
    Costs one range shuffle of the whole input; use :func:`with_identity` when
    ids need only be unique.
    """
    order = order or df.columns
    ranged = df.orderBy(*[F.asc_nulls_first(c) for c in order])
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_raw")
    ).checkpoint()
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_raw").alias("_first")
    )
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    # One row per partition: a size bound that does not grow with the data.
    joined = tagged.join(F.broadcast(offsets), "_part")
    ids = F.lit(int(start)) + F.col("_offset") + (F.col("_raw") - F.col("_first"))
    return joined.select(*df.columns, ids.cast("bigint").alias(name))
