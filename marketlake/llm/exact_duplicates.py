"""Exact duplicates by text digest, with frequent texts taken out of the shuffle.

Texts count as equal when they are identical after every run of ASCII white
space is replaced by one space.  A few texts can make up a large share of all
rows (error pages, boilerplate), and grouping by digest would send each of
them to one task.  So the work is split:

1. a Misra-Gries summary of all digests (``DataFrame.freqItems``) names every
   digest that makes up more than ``support`` of the rows, and perhaps a few
   that don't; it never holds more than ``1 / support`` entries;
2. the exact count and winner of those digests come from a plain aggregation,
   which combines on the map side, and are broadcast: at most ``1 / support``
   rows, whatever the size of the input;
3. all other digests are shuffled as usual; none of their groups is larger
   than ``support`` times the input.

A null text counts as empty.  Of rows with equal texts the one with the
smallest id stays; a null id stays only when the group has no other, and of
repeated rows with the same id exactly one stays.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import landed, spare_name

SUPPORT = 1 / 4096


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of a text's UTF-8 bytes after white space is normalised."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_winners(keyed: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Exact count and smallest id of every digest above ``support``.

    ``keyed`` has the columns ``id`` and ``digest``.  Returns at most
    ``1 / support`` rows of ``digest``, ``keep_id`` and ``group_size``.
    """
    candidates = keyed.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest")
    )
    return (
        keyed.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT
) -> DataFrame:
    """One row per input row: its id, the row that stays for its text, and the group's size.

    Columns: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    keyed = landed(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    winners = landed(frequent_winners(keyed, support), "frequent-texts")
    # Rows repeated with the same id tie; the first of them in the table stays.
    first_rows = (
        keyed.join(F.broadcast(winners), "digest")
        .where(F.col("id").eqNullSafe(F.col("keep_id")))
        .groupBy("digest")
        .agg(F.min("row").alias("keep_row"))
    )
    marked = keyed.join(
        F.broadcast(winners.join(F.broadcast(first_rows), "digest")), "digest", "left"
    )
    frequent = marked.where(F.col("keep_row").isNotNull())
    group = Window.partitionBy("digest")
    others = (
        marked.where(F.col("keep_row").isNull())
        .select("id", "digest", "row")
        .withColumn("keep_id", F.min("id").over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
        .withColumn(
            "keep_row", F.min(F.when(F.col("id").eqNullSafe(F.col("keep_id")), F.col("row"))).over(group)
        )
    )
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT
) -> DataFrame:
    """The input without later copies of equal texts; columns stay as they are.

    Copies of frequent texts go before the shuffle, by a broadcast look-up of
    their winners; what is left is shuffled by digest once.
    """
    digest, keep_id, rank = (spare_name(docs, name) for name in ("digest", "keep_id", "copy"))
    keyed = docs.withColumn(digest, text_digest(F.col(text_col)))
    narrow = landed(keyed.select(F.col(id_col).alias("id"), F.col(digest).alias("digest")), "text-digests")
    winners = landed(frequent_winners(narrow, support), "frequent-texts").select(
        F.col("digest").alias(digest), F.col("keep_id").alias(keep_id), F.lit(True).alias(rank)
    )
    left = keyed.join(F.broadcast(winners), digest, "left").where(
        F.col(rank).isNull() | F.col(id_col).eqNullSafe(F.col(keep_id))
    )
    order = Window.partitionBy(digest).orderBy(F.col(id_col).asc_nulls_last())
    return (
        left.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).select(*docs.columns)
    )
