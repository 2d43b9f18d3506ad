"""Document and token counts of flat token files that have no index.

A flat token file is nothing but token ids of fixed width, little-endian, with an
end identifier after each document.  Large files are read in blocks by many
tasks.  Each task searches its block for end identifiers; documents that run on
across blocks are stitched by a running maximum over the blocks' last ends, a few
numbers for each block.

Every document gives one row, empty ones too.  Tokens after a file's last end
identifier are an unfinished document.  Bytes at a file's end that don't make up
a whole token are left out.  A folder without tokens gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import landed
from marketlake.sinks.paths import open_folder

BLOCK_TOKENS = 8 << 20


def file_blocks(spark: SparkSession, path: str, pattern: str, width: int, block_tokens: int) -> DataFrame:
    """Blocks of all files below a folder: ``file``, ``first`` token and ``tokens``."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "length")
    total = F.floor(F.col("length") / width)
    return (
        listing.where(total > 0)
        .select(F.col("path").alias("file"), total.alias("total"),
                F.explode(F.sequence(F.lit(0).cast("long"), total - 1, F.lit(block_tokens).cast("long"))).alias("first"))
        .select("file", "first", F.least(F.lit(block_tokens), F.col("total") - F.col("first")).alias("tokens"))
    )


def document_tokens(
    spark: SparkSession, path: str, end_token: int, pattern: str = "*", width: int = 4, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document: ``file``, ``document`` from 1, ``start``, ``tokens`` and ``finished``."""
    kind = np.dtype(f"<u{width}")

    def search(batches):
        for batch in batches:
            for file, first, tokens in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "tokens"))):
                filesystem, name = open_folder(file)
                with filesystem.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(tokens * width, first * width), kind)
                ends = np.flatnonzero(ids == end_token) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([first]), pa.array([tokens]),
                     pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64()))],
                    ["file", "first", "tokens", "ends"])

    blocks = file_blocks(spark, path, pattern, width, block_tokens)
    spread = blocks.repartition(max(1, blocks.count()), "file", "first")
    found = landed(spread.mapInArrow(search, "file string, first long, tokens long, ends array<long>"), "token-blocks")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "first", F.size("ends").alias("count"), F.array_max("ends").alias("last")).select(
        "file", "first",
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"),
    )
    finished = (
        found.select("file", "first", "ends").join(carried, ["file", "first"])
        .select("file", "earlier", "last", "ends", F.posexplode("ends").alias("at", "end"))
        .withColumn("start", F.when(F.col("at") == 0, F.col("last")).otherwise(F.get("ends", F.col("at") - 1)) + 1)
        .select("file", (F.col("earlier") + F.col("at") + 1).alias("document"), "start",
                (F.col("end") - F.col("start")).alias("tokens"), F.lit(True).alias("finished"))
    )
    open_ends = (
        found.groupBy("file")
        .agg(F.sum("tokens").alias("total"), F.sum(F.size("ends")).alias("count"), F.max(F.array_max("ends")).alias("last"))
        .withColumn("start", F.coalesce(F.col("last") + 1, F.lit(0)))
        .where("start < total")
        .select("file", F.col("count") + 1, "start", F.col("total") - F.col("start"), F.lit(False))
    )
    return finished.union(open_ends)
