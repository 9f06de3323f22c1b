"""Documents to training data, stage by stage.

Each stage works on what the one before it kept: documents in no known language go, lines that
recur across documents go, of near duplicates one stays, documents that hold benchmark passages
go, and the rest becomes token ids.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/tables")

The folder holds the tables documents and benchmark as Parquet. The token ranks are read from
the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, decontaminate, language, lines, near_duplicates
from encore.llm.tables import read, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the documents' labels name."""
    found = language.identify_language(docs, language.fit(docs))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= language.LEAST_SCORE) & F.col("fits")
    return found.filter(known).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return lines.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = decontaminate.find_benchmark_passages(docs, read(spark, sf_dir, "benchmark"))
    return found.filter(~F.col("contaminated")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers, and their number; every
    text has been decoded again and found equal."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    coded = bpe.encode(docs, ranks)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    ids = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("a text differs from its decoded tokens")))
    return coded.select(
        *[c for c in docs.columns if c != "text"], (F.length("ids") / 4).cast("long").alias("n_tokens"), ids.alias("ids")
    )


STAGES = [
    ("language", keep_known_languages),
    ("recurring_lines", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir, each written before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
