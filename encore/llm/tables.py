"""Reading input tables, and bounded samples to fit models on."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import shared_work_dir

BATCH_ROWS = 1000
BATCH_BYTES = 16 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that df doesn't have: this one, or with more underscores."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_udf(kind: str):
    """A pandas UDF over whole texts. Texts are long, so the session sends fewer rows at once to
    Python from then on, which keeps the tasks' memory small."""
    spark = SparkSession.active()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return F.pandas_udf(kind)


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared folder in spark.checkpoint.dir and read from there.

    Cuts the lineage, so lost executors cost no earlier work, and lets later joins know the
    size. The write's shuffle files go once it is done. A session that names no folder raises an
    error.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/rows-{uuid.uuid4()}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_id(text: str = "text") -> Column:
    """Names a text by its content; null for a null text."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def bounded_sample(df: DataFrame, per_group: int, group: str, *key: str) -> DataFrame:
    """Up to per_group rows for each value of a column, chosen by a hash of key.

    The choice is made in 16 parts, each ranked on its own, and only the best rows of each
    input partition are shuffled, so a group that holds most rows doesn't land in one task.
    """
    from pyspark.sql import Window

    order = F.xxhash64(*key)
    part = Window.partitionBy(group, "_part").orderBy("_order")
    return (
        df.withColumns({"_order": order, "_part": F.pmod(order, F.lit(16))})
        .withColumn("_rank", F.row_number().over(part))
        .filter(F.col("_rank") <= max(1, per_group // 16))
        .drop("_order", "_part", "_rank")
    )
