"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Where tokens of both vocabularies end at the same byte of a text, the text falls into
groups.  All pairs of a first and a second token in one group are linked, and a pair
counts in every document that links it.  Such counts map one vocabulary to the other,
for example to start a model's new embeddings from its old ones.

The work runs on Arrow columns.  Both tokenizers cut between words, so each distinct
word of a batch is aligned once, in one table for all words: token lists are flattened
with the index of their word, widths become end positions by a running sum, a hash
join of both sides' ends finds the group ends, and another one the linked tokens.
Grouped tables count pairs per batch; Spark adds the counts up.  A second pass over the
texts looks the counts up.  Frequent pairs are sent to all tasks, at most
``KNOWN_PAIRS`` of them; links of rarer pairs are joined with their counts by a shuffle.

The first tokenizer reads a space and the text, the second one adds that space itself.
Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give back
byte for byte.  Repeated rows count each; null ids are carried through; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.frames import landed
from marketlake.llm.tokens import Encoder, spaced_words

# Pairs whose counts every task holds; 17 bytes each.
KNOWN_PAIRS = 1 << 21
# Words that the first tokenizer remembers between batches, which spell each word once anyway.
REMEMBERED_WORDS = 100_000
# Bytes of text that are aligned together.
STEP_BYTES = 2 << 20
# Aligned batches that are written and read in one go; each takes some MB, so the default of 128 MB
# or 100 rows, whichever is more, would hold hundreds of MB for every task.
ROWS_TOGETHER = 8


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values in each run."""
    return np.diff(offsets_of(values)[offsets])


def expanded(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of runs that start and last so."""
    return np.arange(lengths.sum()) + np.repeat(starts - offsets_of(lengths)[:-1], lengths)


class Words:
    """The alignment of distinct words: numbers and links for each of them."""

    def __init__(self, ids: tuple[pa.ListArray, pa.ListArray], widths: tuple[np.ndarray, np.ndarray]):
        size = len(ids[0])
        sides = [self._side(*side) for side in zip(ids, widths)]
        ends = pa.table({"end": sides[0]["end"]}).join(pa.table({"end": sides[1]["end"]}), "end", join_type="inner", use_threads=False)
        common = np.sort(ends["end"].to_numpy())
        sides = [
            side.append_column("group", pa.array(np.searchsorted(common, side["end"].to_numpy()))) for side in sides
        ]
        self.tokens = [np.diff(side.offsets.to_numpy()) for side in ids]
        closing = np.isin(sides[0]["end"].to_numpy(), common, assume_unique=True)
        self.groups = np.bincount(sides[0]["word"].to_numpy()[closing], minlength=size)
        linked = sides[0].select(["group", "word", "id"]).join(
            sides[1].select(["group", "id"]), "group", join_type="inner", right_suffix="_right", use_threads=False
        )
        word = linked["word"].to_numpy()
        order = np.argsort(word, kind="stable")
        codes = (linked["id"].to_numpy().astype(np.int64) << 32) + linked["id_right"].to_numpy()
        self.pairs, self.link_pairs = np.unique(codes[order], return_inverse=True)
        self.links = np.bincount(word, minlength=size)
        self.first_link = offsets_of(self.links)
        self._sides, self._n_groups = sides, len(common)

    @staticmethod
    def _side(ids: pa.ListArray, widths: np.ndarray) -> pa.Table:
        """One row per token: its word, id and last byte's position among all words."""
        flat = pc.list_flatten(ids)
        ends = pc.cumulative_sum(pa.array(widths[flat.to_numpy()]))
        return pa.table({"word": pc.list_parent_indices(ids), "id": flat, "end": ends})

    def spelled(self) -> list[str]:
        """The groups of each word as text: ``a1,a2|b1;a3|b2``."""
        halves = []
        for side in self._sides:
            starts = offsets_of(np.bincount(side["group"].to_numpy(), minlength=self._n_groups))
            ids = side["id"].combine_chunks().cast(pa.string())
            halves.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids), ","))
        groups = pc.binary_join_element_wise(*halves, "|")
        by_word = pa.ListArray.from_arrays(pa.array(offsets_of(self.groups), pa.int32()), groups)
        return pc.binary_join(by_word, ";").to_pylist()


class Aligner:
    """Two tokenizers and the bytes that their tokens stand for."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self._first = Encoder(byte_level_file, plain=True, remembered=REMEMBERED_WORDS)
        self._second = SentencePieceProcessor(model_file=piece_file)
        widths = np.zeros(max(self._first.tokens) + 1, np.int64)
        widths[list(self._first.tokens)] = [len(data) for data in self._first.tokens.values()]
        self._pieces = pa.array([self._piece(i) for i in range(len(self._second))], pa.binary())
        self.widths = widths, pc.binary_length(self._pieces).to_numpy().astype(np.int64)

    def _piece(self, i: int) -> bytes:
        piece = self._second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encoded(self, words: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Both tokenizers' ids of each word after a space."""
        ids = self._first.after_space(words)
        starts = pa.array(offsets_of(np.array([len(data) // 4 for data in ids], np.int64)), pa.int32())
        flat = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
        pieces = pa.array(self._second.encode(words, num_threads=1), pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(starts, flat), pieces

    def changed(self, words: list[str], pieces: pa.ListArray) -> set[str]:
        """The words that the second tokenizer's tokens don't give back byte for byte."""
        spelled = pa.ListArray.from_arrays(pieces.offsets, self._pieces.take(pieces.values))
        wanted = pa.array([b" " + word.encode() for word in words], pa.binary())
        same = pc.equal(pc.binary_join(spelled, b""), wanted)
        return {words[i] for i in np.flatnonzero(~same.to_numpy(zero_copy_only=False))}


@lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The worker's tokenizers, loaded once."""
    return Aligner(byte_level_file, piece_file)


class Texts:
    """Texts as places in a table of their distinct, aligned words."""

    def __init__(self, tools: Aligner, texts: list[str | None]):
        split = [spaced_words(text) if text else [] for text in texts]
        self._place(split)
        ids = tools.encoded(self.names)
        changed = tools.changed(self.names, ids[1])
        if changed:
            self._place([words if changed.isdisjoint(words) else [] for words in split])
            ids = tools.encoded(self.names)
        self.words = Words(ids, tools.widths)

    def _place(self, split: list[list[str]]) -> None:
        place = defaultdict(count().__next__)
        self.offsets = offsets_of(np.array([len(words) for words in split], np.int64))
        self.places = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64, self.offsets[-1])
        self.names = list(place)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of a number of each word over every text."""
        return sums(per_word[self.places], self.offsets)

    def pair_texts(self) -> np.ndarray:
        """The number of texts that link each pair."""
        words, text = self.words, np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        once = pa.table({"text": text, "word": self.places}).group_by(["text", "word"], use_threads=False).aggregate([])
        place = once["word"].to_numpy()
        links = words.link_pairs[expanded(words.first_link[place], words.links[place])]
        text = np.repeat(once["text"].to_numpy().astype(np.int32), words.links[place])
        linked = pa.table({"text": text, "pair": links.astype(np.int32)})
        counts = (
            linked.group_by(["text", "pair"], use_threads=False).aggregate([])
            .group_by("pair", use_threads=False).aggregate([([], "count_all")])
        )
        found = np.zeros(len(words.pairs), np.int64)
        found[counts["pair"].to_numpy()] = counts["count_all"].to_numpy()
        return found

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, and an empty string for texts without tokens."""
        spelled = self.words.spelled()
        bounds, places = self.offsets.tolist(), self.places.tolist()
        found = (";".join(map(spelled.__getitem__, places[a:b])) for a, b in zip(bounds, bounds[1:]))
        return [groups and hashlib.sha256(groups.encode()).hexdigest() for groups in found]


def grouped(batches, column: str):
    """Arrow batches in slices of about STEP_BYTES bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        first = 0
        while first < len(ends):
            held = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, held + STEP_BYTES, "right")))
            yield batch.slice(first, last - first)
            # Joins and groupings leave free memory behind, which the worker would keep.
            pa.default_memory_pool().release_unused()
            first = last


# One row per aligned batch: its texts' numbers, and what places the links of each text.
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
PLACED = ["offsets", "places", "first_link", "link_pairs"]


def align_batches(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str, text_col: str) -> DataFrame:
    """Alignments of whole batches of texts, one row for each batch.

    The columns ``ids``, NUMBERS and ``digests`` are lists with an item per text,
    ``pairs`` and ``pair_texts`` with one per linked pair of the batch, and PLACED
    holds little-endian 32-bit numbers.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lists = {"ids": rows.schema[0].dataType, **dict.fromkeys(NUMBERS, T.LongType()), "digests": T.StringType(),
             "pairs": T.LongType(), "pair_texts": T.LongType()}
    schema = T.StructType(
        [*(T.StructField(name, T.ArrayType(kind)) for name, kind in lists.items()),
         *(T.StructField(name, T.BinaryType()) for name in PLACED)]
    )

    def align(batches):
        for batch in grouped(batches, "text"):
            texts = Texts(aligner(byte_level_file, piece_file), batch.column("text").to_pylist())
            words = texts.words
            numbers = [texts.total(n) for n in (*words.tokens, words.groups, words.links)]
            items = [batch.column("id"), *map(pa.array, numbers), pa.array(texts.digests(), pa.string()),
                     pa.array(words.pairs), pa.array(texts.pair_texts())]
            placed = [texts.offsets, texts.places, words.first_link, words.link_pairs]
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(pa.array([0, len(item)], pa.int32()), item) for item in items),
                 *(pa.array([numbers.astype("<u4").tobytes()]) for numbers in placed)],
                schema.names,
            )

    return rows.mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair is linked: ``first``, ``second``, ``pair``, ``texts`` and ``best``.

    ``pair`` holds the first id in its upper and the second in its lower 32 bits.
    ``best`` marks the pairs that no other pair of the same first token surpasses.
    """
    found = aligned.select(F.inline(F.arrays_zip("pairs", "pair_texts")))
    counts = found.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_texts").alias("texts")).select(
        F.shiftright("pair", 32).cast("int").alias("first"),
        F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("second"),
        "pair",
        "texts",
    )
    counts = landed(counts, "pair-counts")
    highest = counts.groupBy("first").agg(F.max("texts").alias("highest"))
    return landed(
        counts.join(highest, "first").withColumn("best", F.col("texts") == F.col("highest")).drop("highest"), "pairs"
    )


def frequent_pairs(counts: DataFrame, most: int) -> tuple[pa.Table, int]:
    """The pairs with the most documents, no more than ``most``, and the binary digits of the least of them."""
    sizes = counts.groupBy(F.length(F.bin("texts")).alias("digits")).agg(F.count(F.lit(1)).alias("pairs"))
    held, least = 0, 64
    for digits, pairs in sorted(sizes.collect(), reverse=True):
        if held + pairs > most:
            break
        held, least = held + pairs, digits
    known = counts.where(F.length(F.bin("texts")) >= least)
    return known.select("pair", "texts", "best").toArrow().sort_by("pair"), least


def align_documents(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
    known_pairs: int = KNOWN_PAIRS,
) -> DataFrame:
    """One row per document: tokens of both kinds, groups, links, and how common its links are.

    ``n_best`` counts the links that are the most common one of their first token,
    ``count_sum`` adds up the links' document counts, and ``groups_sha256`` is the
    digest of all groups as text (``a1,a2|b1;a3|b2,b3``), empty without tokens.
    """
    aligned = landed(
        align_batches(docs, byte_level_file, piece_file, id_col, text_col), "alignments",
        **{"parquet.block.row.count.limit": ROWS_TOGETHER},
    )
    counts = pair_counts(aligned)
    frequent, least = frequent_pairs(counts, known_pairs)
    sent = docs.sparkSession.sparkContext.broadcast([column.to_numpy() for column in frequent.columns])
    schema = T.StructType(
        [T.StructField(id_col, aligned.schema["ids"].dataType.elementType),
         *(T.StructField(name, T.LongType()) for name in (*NUMBERS, "n_best", "count_sum")),
         T.StructField("groups_sha256", T.StringType()), T.StructField("_rare", T.ArrayType(T.LongType()))]
    )

    def look_up(batches):
        known, in_texts, is_best = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: column[row] for name, column in zip(batch.schema.names, batch.columns)}
                offsets, places, first_link, link_pairs = (np.frombuffer(value[name].as_buffer(), "<u4") for name in PLACED)
                pairs = value["pairs"].values.to_numpy()
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                texts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
                texts[found], best[found] = in_texts[at[found]], is_best[at[found]]
                n_best, count_sum = (
                    sums(sums(per_pair[link_pairs], first_link)[places], offsets) for per_pair in (best, texts)
                )
                # Links of pairs that aren't known here, word by word and then text by text.
                rare = ~found[link_pairs]
                per_word = sums(rare, first_link)
                codes = pairs[link_pairs[rare]][expanded(offsets_of(per_word)[places], per_word[places])]
                bounds = pa.array(offsets_of(sums(per_word[places], offsets)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [value["ids"].values, *(value[name].values for name in NUMBERS), pa.array(n_best), pa.array(count_sum),
                     value["digests"].values, pa.ListArray.from_arrays(bounds, pa.array(codes))],
                    schema.names,
                )

    columns = ["ids", *NUMBERS, "digests", "pairs", *PLACED]
    result = aligned.select(*columns).mapInArrow(look_up, schema)
    if least <= 1:
        return result.drop("_rare")
    result = landed(result.withColumn("_row", F.monotonically_increasing_id()), "aligned-documents")
    found = (
        result.select("_row", F.explode("_rare").alias("pair")).join(counts, "pair").groupBy("_row")
        .agg(F.sum(F.col("best").cast("long")).alias("_best"), F.sum("texts").alias("_texts"))
    )
    return result.join(found, "_row", "left").select(
        id_col,
        *NUMBERS,
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_texts", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
