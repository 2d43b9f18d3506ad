"""The operators applied to a folder of tables, one function per result.

Each function takes a SparkSession and the folder that holds ``documents``,
``pages``, ``labels``, ``embeddings`` and ``conversations`` as
``<name>.parquet``, works on the whole table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bin_packing, centroid_clusters, exact_duplicates, licenses, line_quality, near_duplicates, packing
from marketlake.llm import segment_sampling, text_compression, token_alignment, vector_search, warc_archive
from marketlake.llm.tokens import tokenizer_path
from marketlake.work import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(key: Column) -> Column:
    """Fold 0 to 4 of a row, by the CRC-32 of its id as text."""
    return F.crc32(key.cast("string").cast("binary")) % 5


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> line_quality.LineModel | None:
    """A line model fitted on those of ``docs`` that have a label and lie in folds 1 to 4."""
    labels = _table(spark, tables_dir, "labels").where(_fold(F.col("doc_id")) != 0)
    return line_quality.fit_on_documents(docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that learns from folds 1 to 4 only."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(spark, docs, tables_dir)
    return docs.select(
        "doc_id",
        (_fold(F.col("doc_id")) == 0).alias("held_out"),
        line_quality.quality_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= line_quality.ACCEPT_SCORE).cast("int"))


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays for its text and the number of equal texts."""
    return exact_duplicates.duplicate_groups(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut into training sequences of at most 1024 tokens, with a checksum of the ids."""
    sequences = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path())
    return sequences.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest document that near-duplicate links lead to."""
    return near_duplicates.link_groups(_table(spark, tables_dir, "documents"))


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document by models that learn from all folds but fold 1."""
    docs = _table(spark, tables_dir, "documents")
    scores = text_compression.score_texts(docs, _fold(F.col("doc_id")) != 1)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return vector_search.search(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: sizes, digests and what refers to what."""
    root = run_dir(spark, "archives")
    manifest = warc_archive.write_archives(_table(spark, tables_dir, "pages"), root)
    return warc_archive.read_archives(spark, root, manifest).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that documents consist of, or that their lines name."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def sampled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four distinct piece segmentations of every document and conversation turn, for training on varied tokens.

    ``turn`` is null for documents, whose ``doc_id`` is in ``id``.
    """
    docs = _table(spark, tables_dir, "documents").select(
        F.lit("documents").alias("source"), F.col("doc_id").alias("id"), F.lit(None).cast("long").alias("turn"), "text"
    )
    turns = _table(spark, tables_dir, "conversations").select(
        F.lit("conversations").alias("source"), F.col("conv_id").alias("id"), "turn", "text"
    )
    return segment_sampling.sampled_segmentations(
        docs.union(turns), ["source", "id", "turn"], segment_sampling.model_path()
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common its links are."""
    return token_alignment.align_documents(
        _table(spark, tables_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors in 40 clusters, started from vectors that a hash of their ids picks."""
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return centroid_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"), by_hash)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size in bytes, equal texts together."""
    shards = bin_packing.shard_documents(_table(spark, tables_dir, "documents"), shards=40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
