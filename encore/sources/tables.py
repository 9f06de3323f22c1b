"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy and typed to the declared schema, so Catalyst prunes unused
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared column order and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener events as staged: the 18 staging_events columns."""
    return read_table(spark, data_dir, "play_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song catalog as staged: the nine staging_songs columns."""
    return read_table(spark, data_dir, "song_catalog")
