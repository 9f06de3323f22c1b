"""Ordered-run operators (gap sessions, runs of equal values) that stay bounded per task.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts all rows of a key in one
task, so one very active key can stall a job. These operators split the
ordering work in two levels:

1. within (key, time bucket) -- a bounded slice of one key's rows -- find the
   local runs with an ordinary window;
2. within key, over one row per local run, stitch the local runs into global
   ones.

Only the second level sees a whole key, and it sees one row per local run,
not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_ms: int,
    measures: dict[str, F.Column],
    bucket_ms: int = DAY_MS,
) -> DataFrame:
    """Sessions of each key: maximal runs where consecutive ts are at most ``gap_ms`` apart.

    ``measures`` maps output names to per-row numeric columns that are summed
    per session (e.g. ``{"events": F.lit(1)}``). Rows with NULL key or ts must
    be filtered by the caller. Returns (key, session_start, session_end, *measures).

    Sessions are first cut within (key, time bucket) slices; the second level
    orders one row per local session by key. A key has at most one session
    per ``gap_ms`` of its time span, so that window stays small however many
    events the key has. The plan is a single chain of operators: the input is
    scanned and aggregated once.
    """
    names = list(measures)
    points = df.groupBy(key, ts).agg(*[F.sum(measures[n]).alias(n) for n in names])
    points = points.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)))

    local = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(local)
    points = points.withColumn("_is_start", prev.isNull() | ((F.col(ts) - prev) > gap_ms))
    points = points.withColumn(
        "_local_start",
        F.last(F.when(F.col("_is_start"), F.col(ts)), ignorenulls=True).over(
            local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    local_sessions = points.groupBy(key, "_bucket", "_local_start").agg(
        F.max(ts).alias("_end"), *[F.sum(n).alias(n) for n in names]
    )

    chain = Window.partitionBy(key).orderBy("_local_start")
    prev_end = F.lag("_end").over(chain)
    stitched = local_sessions.withColumn(
        "_is_new", prev_end.isNull() | ((F.col("_local_start") - prev_end) > gap_ms)
    ).withColumn(
        "session_start",
        F.last(F.when(F.col("_is_new"), F.col("_local_start")), ignorenulls=True).over(
            chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return stitched.groupBy(key, "session_start").agg(
        F.max("_end").alias("session_end"), *[F.sum(n).cast("bigint").alias(n) for n in names]
    )


def value_runs(
    df: DataFrame, key: str, ts: str, value: str, bucket_ms: int = DAY_MS
) -> DataFrame:
    """Periods of unchanged ``value`` per key in ts order.

    Returns (key, value, valid_from, valid_to): valid_to is the next period's
    first ts, NULL for the last period. Repeated rows change nothing. Of two
    values at one ts, the one that holds already comes first, so only the other
    starts a period there. Rows with NULL ts or value must be filtered by the
    caller.
    """
    points = df.groupBy(key, ts).agg(F.sort_array(F.collect_set(value)).alias("_all"))
    points = points.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)))
    local = Window.partitionBy(key, "_bucket").orderBy(ts)
    points = points.withColumn("_prev", F.lag("_all").over(local)).withColumn("_next", F.lead("_all").over(local))
    # Keep local change points, ties and each bucket's last row; between two kept
    # rows of a bucket the value equals the earlier kept row's value.
    tied = F.size("_all") > 1
    kept = points.where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_all")) | tied | F.col("_next").isNull()
    ).select(key, ts, "_all")
    chain = Window.partitionBy(key).orderBy(ts)
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    kept = kept.withColumn("_at", F.row_number().over(chain))
    sure = F.last(F.when(~tied, F.struct(F.col("_at").alias("at"), F.col("_all")[0].alias("value"))), ignorenulls=True)
    # Each tie since the last single value has switched to the other value.
    first, last = F.col("_all")[0], F.element_at("_all", -1)
    kept = kept.withColumn("_sure", sure.over(before))
    switched = (F.col("_at") - F.coalesce("_sure.at", F.lit(0)) - 1) % 2 == 1
    from_last = F.coalesce(F.col("_sure.value") == last, F.lit(False))
    holds = F.when(from_last != switched, last).otherwise(first)
    rows = kept.select(key, ts, F.posexplode(F.concat(F.array(holds), F.array_remove("_all", holds))).alias("_turn", value))
    order = Window.partitionBy(key).orderBy(ts, "_turn")
    starts = rows.withColumn("_prev", F.lag(value).over(order)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(value))
    )
    return starts.select(
        key,
        value,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(order).alias("valid_to"),
    )
