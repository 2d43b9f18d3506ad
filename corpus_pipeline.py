"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the stage before it kept.  ``run`` lands
every stage's result below the session's ``spark.checkpoint.dir`` before the next
one starts, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import exact_duplicates, line_quality, near_duplicates, packing, queries
from marketlake.llm.frames import landed
from marketlake.llm.tokens import tokenizer_path


def keep_good_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line model accepts; it learns from the ``labels`` table."""
    model = queries.quality_model(spark, docs, tables_dir)
    return docs.where(line_quality.quality_score(model, F.col("text")) >= line_quality.ACCEPT_SCORE)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that near-duplicate links connect."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, with their ids."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_lines),
    ("exact-duplicates", drop_equal_texts),
    ("near-duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    result = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        result = landed(stage(spark, result, tables_dir), name)
    return result
