"""How long after it happened each event reached the warehouse, to tune stream lateness limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import utc_date

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
GROUP = ["event_date", "source"]


def late_events_report(events: DataFrame, late_after_ms: int = HOUR_MS) -> DataFrame:
    """Per UTC day of the event and source: events, late ones, 99th percentile and longest delay.

    ``events`` has ts and received_at in epoch milliseconds and source. Events without ts are left
    out; none is left out for being too late. The percentile is the smallest delay that at least
    99% of the group's events don't exceed. Equal delays are counted first, and the delay is
    looked up in the one minute that holds its rank, so a large group isn't sorted in one task.
    """
    delay = F.col("received_at") - F.col("ts")
    delays = (
        events.where("ts IS NOT NULL")
        .groupBy(utc_date("ts").alias("event_date"), "source", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("minute", F.floor(F.col("delay") / MINUTE_MS))
    )
    late = F.when(F.col("delay") > late_after_ms, F.col("n")).otherwise(0)
    minutes = delays.groupBy(*GROUP, "minute").agg(
        F.sum("n").alias("n"), F.sum(late).alias("late"), F.max("delay").alias("longest")
    )
    group = Window.partitionBy(*GROUP)
    up_to = group.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    minutes = minutes.select(
        *GROUP, "minute",
        (F.sum("n").over(up_to) - F.col("n")).alias("before"), F.col("n").alias("here"),
        F.sum("n").over(group).alias("events"), F.sum("late").over(group).alias("late_events"),
        F.max("longest").over(group).alias("max_delay_ms"),
    )
    # the rank is ceil(0.99 * events), in whole numbers
    rank = F.floor((F.col("events") * 99 + 99) / 100)
    holding = minutes.withColumn("rank", rank).where("before < rank AND rank <= before + here")
    in_minute = Window.partitionBy(*GROUP, "minute").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    reached = delays.withColumn("seen", F.sum("n").over(in_minute)).join(holding, [*GROUP, "minute"])
    return reached.where("before + seen >= rank").groupBy(*GROUP).agg(
        F.first("events").alias("events"), F.first("late_events").alias("late_events"),
        F.min("delay").alias("p99_delay_ms"), F.first("max_delay_ms").alias("max_delay_ms"),
    )
