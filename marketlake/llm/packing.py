"""Training sequences by power-of-two decomposition of documents.

A document's token ids, closed by an end token, are cut into pieces whose
lengths are powers of two: as many of the longest length as fit, then one for
each binary digit of the rest.  Each piece is a training sequence of its own, so
no sequence mixes documents and none needs padding.  Batches take sequences of
one length, which is what the buckets are for.

Special tokens that a text spells out count as such, as the tokenizer reads them.

A null text counts as empty and gives one sequence with the end token only.
Repeated rows are cut like any other; null ids are carried through; an empty
table gives no sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.tokens import encoder

LONGEST = 1024
END_TOKEN = 0
# Bytes of token ids that a task hands on at a time.
BATCH_BYTES = 8 << 20


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, at most ``longest`` and in falling order, that add up to ``tokens``."""
    rest = tokens % longest
    digits = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return [longest] * (tokens // longest) + digits


def cut_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    longest: int = LONGEST, end_token: int = END_TOKEN,
) -> DataFrame:
    """All pieces of all documents: id, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    end = np.array([end_token], "<u4").tobytes()
    names = [id_col, "start", "length", "doc_tokens", "ids"]
    schema = T.StructType(
        [rows.schema[0], *(T.StructField(n, T.LongType()) for n in names[1:4]), T.StructField("ids", T.BinaryType())]
    )

    def pieces(batches):
        encode_all = encoder(tokenizer_file).encode_all
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            found, size = [], 0

            def result():
                source, *columns = zip(*found)
                arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                return pa.RecordBatch.from_arrays([ids.take(pa.array(source)), *arrays], names)

            for row, tokens in enumerate(encode_all(text.as_py() or "" for text in texts)):
                tokens += end
                total, start = len(tokens) // 4, 0
                for length in piece_lengths(total, longest):
                    found.append((row, start, length, total, tokens[4 * start : 4 * (start + length)]))
                    start += length
                size += len(tokens)
                if size > BATCH_BYTES:
                    yield result()
                    found, size = [], 0
            if found:
                yield result()

    return rows.mapInArrow(pieces, schema)


def pack(docs: DataFrame, tokenizer_file: str, **options) -> DataFrame:
    """Pieces with their place: each is a sequence, and equal lengths have adjoining ids.

    The upper bits of ``sequence_id`` name the bucket, longest first; the lower
    bits number the sequences within partitions.  ``offset`` is always 0.
    """
    pieces = cut_documents(docs, tokenizer_file, **options)
    bucket = F.lit(options.get("longest", LONGEST).bit_length()) - F.length(F.bin("length"))
    return pieces.withColumn(
        "sequence_id", F.shiftleft(bucket.cast("long"), 58) + F.monotonically_increasing_id()
    ).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder for each length, ready for batches of one shape."""
    sequences.hint("rebalance", "length").write.partitionBy("length").parquet(path)
