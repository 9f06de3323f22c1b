"""Set similarity at scale: MinHash signatures, LSH banding, exact verification.

Candidate pairs come only from items that share an LSH band bucket, so the
job never pairs up all items of a group; every candidate is then verified
with its exact Jaccard similarity, computed by a join on members.

With ``rows_per_band`` r and ``bands`` b, a pair of similarity J becomes a
candidate with probability 1 - (1 - J^r)^b; the defaults (r=3, b=85) miss one
in a billion pairs of J = 0.6.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(sets: DataFrame, item: str, member: str, num_hashes: int) -> DataFrame:
    """(item, sig): sig[i] is the least i-th hash over the item's members."""
    hashes = [F.min(F.xxhash64(F.lit(i), F.col(member))).alias(f"h{i}") for i in range(num_hashes)]
    return sets.groupBy(item).agg(*hashes).select(
        item, F.array(*[f"h{i}" for i in range(num_hashes)]).alias("sig")
    )


def similar_pairs(
    sets: DataFrame,
    item: str,
    member: str,
    threshold: float,
    rows_per_band: int = 3,
    bands: int = 85,
) -> DataFrame:
    """Pairs (a, b), a < b, with exact Jaccard similarity >= ``threshold``.

    ``sets`` holds (item, member) rows; repeats are ignored.
    """
    pairs_in = sets.select(item, member).distinct()
    sigs = minhash_signatures(pairs_in, item, member, rows_per_band * bands)
    buckets = sigs.select(
        item,
        F.posexplode(
            F.array(
                *[
                    F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band))
                    for b in range(bands)
                ]
            )
        ).alias("band", "bucket"),
    )
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col(f"a.{item}") < F.col(f"b.{item}"))
        .select(F.col(f"a.{item}").alias("item_a"), F.col(f"b.{item}").alias("item_b"))
        .distinct()
    )
    sizes = pairs_in.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    la = pairs_in.select(F.col(item).alias("item_a"), F.col(member).alias("m"))
    lb = pairs_in.select(F.col(item).alias("item_b"), F.col(member).alias("m"))
    shared = (
        candidates.join(la, "item_a")
        .join(lb, ["item_b", "m"])
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    sa = sizes.select(F.col(item).alias("item_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col(item).alias("item_b"), F.col("n").alias("nb"))
    scored = shared.join(sa, "item_a").join(sb, "item_b").select(
        "item_a",
        "item_b",
        (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= threshold)
