"""Graph and similarity jobs over listening behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import is_listener
from encore.operators.graph import pagerank
from encore.operators.minhash import similar_pairs
from encore.plans.listeners import song_transitions
from encore.plans.reports import fact_pairs


def artist_pagerank(events: DataFrame) -> DataFrame:
    """Artist centrality: PageRank over artist-to-artist session transitions (self-loops dropped)."""
    edges = (
        song_transitions(events)
        .where(F.col("from_artist") != F.col("to_artist"))
        .select(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst"), F.col("transitions").alias("weight"))
    )
    return pagerank(edges).select(F.col("node").alias("artist"), "rank")


def song_similarity(events: DataFrame, songs: DataFrame, min_listeners: int = 5, threshold: float = 0.5) -> DataFrame:
    """Catalog song pairs whose listener sets overlap strongly (Jaccard >= threshold).

    Songs with fewer than ``min_listeners`` distinct identified listeners are
    left out. Reported similarities are exact.
    """
    listened = fact_pairs(events, songs).where(is_listener("user_id") & F.col("song_id").isNotNull())
    sets = listened.select("song_id", "user_id").distinct()
    eligible = sets.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_listeners)
    sets = sets.join(eligible.select("song_id"), "song_id", "left_semi")
    return similar_pairs(sets, "song_id", "user_id", threshold).select(
        F.col("item_a").alias("song_a"), F.col("item_b").alias("song_b"), "jaccard"
    )
