"""Log-probability of texts by prediction by partial matching over bytes.

A text is read as its words, lower-cased and parted by one space, and an end
mark.  Every byte is predicted from the longest of its preceding contexts (up to
``ORDER`` bytes) that the trained trie holds.  A byte not seen there escapes to
the next shorter context: half an occurrence of each distinct byte seen goes to
the escape (method D), and bytes that the longer context already offered are excluded from
the shorter one.  Below the empty context all other bytes are equally likely.

Every byte string of the training texts counts, however rare it is.  A string's
score depends on the counts of its contexts only, and those meet where the last
three context bytes are equal; shorter contexts are few and are broadcast.

Beside it, each text gets the score of a smoothed word-frequency model over the
same words and end marks.

Both scores are sums over a text's strings and words, so all of them get their
value once.  Those that make up at least a ``1 / FREQUENT`` share are a list of
bounded length, which is broadcast and looked up where texts are read.  The rest
meet their values in buckets, where no single one can take much room.

A null text counts as empty: it has only its end mark.  Rows are scored
independently, repeated ones too; an empty table gives an empty result, and
without training texts all bytes are equally likely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.frames import landed
from marketlake.llm.text_arrays import is_space, lowered, mixed, steps, text_bytes, word_hashes

ORDER = 5
END = 0x0A
DISCOUNT = 0.5
# Strings and words with at least this share (its inverse) of all are looked up where texts are read.
FREQUENT = 1 << 22
# Bytes of text for each bucket of rarer strings and words.
BUCKET_BYTES = 12 << 20
LEAST_BUCKETS = 48
# Bytes of text whose counts a task adds up before it hands them on.
COUNTED_BYTES = 16 << 20
# Strings of up to so many bytes are broadcast.
SHORT = 3
# Bytes as they are read: in lower case, and every white space as a space.
_PLAIN = np.where(is_space(np.arange(256)), np.uint8(0x20), lowered(np.arange(256)))
_END_WORD = np.uint64(0x5851F42D4C957F2D)
# Set in the keys of words; strings have 48 bits.
_WORD = np.uint64(1 << 63)


def context_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the normalised texts, it and the ORDER bytes before it as one number.

    Returns them with the offsets of the texts.  Before a text's first byte stand end marks.
    """
    space = is_space(data)
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    firsts = offsets[:-1].copy()  # of each text the first byte that is no space, or that of the next text with one
    spaced = np.flatnonzero(np.append(space, True)[firsts])
    firsts[spaced] = np.append(begins, len(data))[np.searchsorted(begins, firsts[spaced])]
    # One space stays before each word but the first of a text.
    kept = ~space
    kept[:-1] |= kept[1:]
    leading = firsts[firsts > 0] - 1
    kept[leading[space[leading]]] = False
    lengths = np.diff(np.concatenate([[0], np.cumsum(kept)])[offsets])
    ends = np.cumsum(lengths + ORDER + 1)
    real = np.ones(ends[-1] if len(ends) else 0, bool)
    real[((ends - lengths - ORDER - 1)[:, None] + np.arange(ORDER)).ravel()] = False
    inside = real.copy()
    inside[ends - 1] = False
    stream = np.full(len(real), END, np.uint8)
    stream[inside] = _PLAIN[data[kept]]
    two = stream.astype(np.uint16)
    two[1:] |= two[:-1] << np.uint16(8)
    four = two.astype(np.uint32)
    four[2:] |= two[:-2].astype(np.uint32) << np.uint32(16)
    strings = four.astype(np.uint64)
    strings[4:] |= two[:-4].astype(np.uint64) << np.uint64(32)
    return strings[real], np.concatenate([[0], np.cumsum(lengths + 1)])


def text_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of all strings and then of all words and end marks, the text of each, and the number of strings."""
    strings, ends = context_strings(data, offsets)
    hashes, starts = word_hashes(data, offsets)
    first = np.searchsorted(starts, offsets)
    words = np.insert(hashes, first[1:], _END_WORD) | _WORD
    texts = np.arange(len(offsets) - 1)
    owner = np.concatenate([np.repeat(texts, np.diff(ends)), np.repeat(texts, np.diff(first) + 1)])
    return np.concatenate([strings, words]), owner, len(strings)


def key_counts(texts: DataFrame) -> DataFrame:
    """How often each string and word occurs in column ``text``, and how often where ``training`` is true."""

    def counted(batches):
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            for first, last in steps(bounds, COUNTED_BYTES):
                yield from added_up(batch.slice(first, last - first))
                # The worker would keep the memory of what it has handed on.
                pa.default_memory_pool().release_unused()

    def added_up(batch):
        data, offsets = text_bytes(batch.column("text"))
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
        parts = {True: [], False: []}
        for i, j in steps(offsets):
            keys, owner, _ = text_keys(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            trained = training[i:j][owner]
            for kind, found in parts.items():
                found.append(np.unique(keys[trained == kind], return_counts=True))
        for kind, found in parts.items():
            keys, n = (np.concatenate(part) for part in zip(*found))
            found.clear()
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            n = np.add.reduceat(n, first) if len(first) else n
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), pa.array(n), pa.array(n * kind)], ["key", "n", "trained"])

    rows = texts.select("text", "training").mapInArrow(counted, "key long, n long, trained long")
    return rows.groupBy("key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))


class ContextTrie:
    """Counts of byte strings by length, with what escapes between contexts need."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[i]``: sorted strings of i + 1 bytes as numbers, and their counts."""
        self.strings = [s for s, _ in levels]
        levels = [(s, n - DISCOUNT) for s, n in levels]
        self.log_counts = [np.log10(n) for _, n in levels]
        self.contexts, self.found, self.escape, self.lower_found, self.lower_escape = [], [], [], [], []
        seen = []
        for order, (strings, counts) in enumerate(levels):
            contexts, first = np.unique(strings >> np.uint64(8), return_index=True)
            sizes = np.diff(np.append(first, len(strings)))
            inside = np.add.reduceat(counts, first) if len(first) else counts
            total = inside + DISCOUNT * sizes
            if order:
                at = self._index(self.strings[order - 1], contexts)
                total = np.maximum(np.where(at >= 0, levels[order - 1][1][at] + DISCOUNT, 0), total)
            weight = total - inside
            self.contexts.append(contexts)
            self.found.append(np.log10(inside + weight))
            self.escape.append(np.log10(weight) - np.log10(inside + weight))
            seen.append((inside, weight))
            if order == 0:
                self.lower_found.append(np.full(len(contexts), np.log10(256 - sizes)))
                self.lower_escape.append(np.zeros(len(contexts)))
                continue
            # What is left in the next shorter context once this one's bytes are excluded.
            short = np.uint64((1 << 8 * order) - 1)
            twins = self._index(self.strings[order - 1], strings & short)
            taken = np.add.reduceat(levels[order - 1][1][twins], first) if len(first) else counts
            parent = self._index(self.contexts[order - 1], contexts & np.uint64((1 << 8 * (order - 1)) - 1))
            rest = seen[order - 1][0][parent] - taken
            weight = seen[order - 1][1][parent] - DISCOUNT * sizes
            offers = rest > 0.25  # else the shorter context has no other byte and is passed for free
            self.lower_found.append(np.log10(np.where(offers, rest + weight, 1)))
            self.lower_escape.append(np.where(offers, np.log10(np.where(offers, weight, 1)), 0) - self.lower_found[-1])

    @staticmethod
    def _index(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Positions in a sorted table, -1 where missing."""
        if not len(table):
            return np.full(len(wanted), -1)
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return np.where(table[at] == wanted, at, -1)

    def log_probability(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of each string's last byte after the bytes before it."""
        result = np.zeros(len(strings))
        open_rows = np.arange(len(strings))
        above = np.full(len(strings), -1)  # context of the next higher order that was escaped from
        for order in range(len(self.strings) - 1, -1, -1):
            rows = strings[open_rows] & np.uint64((1 << 8 * (order + 1)) - 1)
            context = self._index(self.contexts[order], rows >> np.uint64(8))
            string = self._index(self.strings[order], rows)
            came = above >= 0
            known, hit = context >= 0, string >= 0
            step = np.zeros(len(rows))
            fresh = known & ~came
            step[fresh] = np.where(
                hit[fresh], self.log_counts[order][string[fresh]] - self.found[order][context[fresh]],
                self.escape[order][context[fresh]],
            )
            if came.any():
                source = above[came]
                step[came] = np.where(
                    hit[came], self.log_counts[order][string[came]] - self.lower_found[order + 1][source],
                    self.lower_escape[order + 1][source],
                )
            result[open_rows] += step
            open_rows, above = open_rows[~hit], context[~hit]
        rest = 256 if not len(self.contexts[0]) else 10 ** self.lower_found[0][0]
        result[open_rows] -= np.log10(rest)
        return result


def _level(strings: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted last ``length`` bytes of strings, and their counts."""
    short, where = np.unique(strings & np.uint64((1 << 8 * length) - 1), return_inverse=True)
    return short, np.bincount(where, counts, len(short)).astype(np.int64)


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((mixed(keys) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def key_values(counts: DataFrame, buckets: int) -> DataFrame:
    """What each key of ``counts`` adds to a text's score: ``bucket``, ``key``, ``n`` and ``value``.

    For a string it is the log10 probability of its last byte; for a word, log10
    of its smoothed count, which is positive if training texts have the word.
    """
    short = (
        counts.where("key >= 0 and trained > 0")
        .groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * SHORT) - 1)).alias("key")).agg(F.sum("trained").alias("n")).toArrow()
    )
    strings, n = short.column("key").to_numpy().astype(np.uint64), short.column("n").to_numpy()
    shared = counts.sparkSession.sparkContext.broadcast([_level(strings, n, k) for k in range(1, SHORT + 1)])

    def valued(table: pa.Table) -> pa.Table:
        keys, trained = table.column("key").to_numpy().view(np.uint64), table.column("trained").to_numpy()
        values = np.log10(trained + 0.5)
        is_string = keys < _WORD
        known = is_string & (trained > 0)
        longer = [_level(keys[known], trained[known], k) for k in range(SHORT + 1, ORDER + 2)]
        values[is_string] = ContextTrie(shared.value + longer).log_probability(keys[is_string])
        return pa.table({"bucket": _buckets(keys, buckets), "key": table.column("key"), "n": table.column("n"), "value": values})

    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    meeting = F.pmod(F.xxhash64(F.when(F.col("key") >= 0, context).otherwise(F.col("key"))), F.lit(buckets))
    return counts.groupBy(meeting).applyInArrow(valued, "bucket int, key long, n long, value double")


class FrequentValues:
    """Values of frequent keys; most are found by one look at a table of slots."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.bits = max(len(keys).bit_length(), 1)
        self.slots = np.zeros(1 << self.bits, np.int32)
        rising = np.argsort(counts[order])  # of keys that share a slot, the most frequent one comes last and stays
        self.slots[self._slot(self.keys[rising])] = rising

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 where it isn't frequent, and the positions of those that aren't."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.arange(len(keys))
        at = self.slots[self._slot(keys)]
        open_rows = np.flatnonzero(self.keys[at] != keys)
        at[open_rows] = np.minimum(np.searchsorted(self.keys, keys[open_rows]), len(self.keys) - 1)
        rare = open_rows[self.keys[at[open_rows]] != keys[open_rows]]
        values = self.values[at]
        values[rare] = 0
        return values, rare


def _sums(keys: np.ndarray, values: np.ndarray, owner: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Sums over the keys of each text."""
    word = keys >= _WORD
    return {
        "n_known": np.bincount(owner, word & (values > 0), size).astype(np.int64),
        "part": np.bincount(owner, values * word, size),
        "score": np.bincount(owner, values * ~word, size),
    }


def text_rows(batch: pa.RecordBatch, frequent: FrequentValues, buckets: int, schema: pa.Schema):
    """A row for each text with the sums over its frequent keys, and rows with the other keys by bucket."""
    data, offsets = text_bytes(batch.column("text"))
    ids = batch.column("row").to_numpy()
    for i, j in steps(offsets):
        keys, owner, strings = text_keys(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        values, rare = frequent.find(keys)
        texts = {name: batch.column(name).slice(i, j - i) for name in ("row", "id", "training")}
        texts |= _sums(keys, values, owner, j - i)
        texts |= {"n_tokens": np.bincount(owner[strings:], minlength=j - i), "bucket": (ids[i:j] % buckets).astype(np.int32)}
        yield _filled(texts, j - i, schema)
        bucket = _buckets(keys[rare], buckets)
        order = np.argsort(bucket, kind="stable")
        rare, bucket = rare[order], bucket[order]
        cut = np.flatnonzero(np.diff(bucket, prepend=-1))
        limits = pa.array(np.append(cut, len(rare)).astype(np.int32))
        yield _filled({
            "bucket": bucket[cut],
            "keys": pa.ListArray.from_arrays(limits, pa.array(keys[rare].view(np.int64))),
            "owners": pa.ListArray.from_arrays(limits, pa.array(ids[i:j][owner[rare]])),
        }, len(cut), schema)


def _filled(columns: dict, size: int, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema``; columns that aren't given are null."""
    return pa.RecordBatch.from_arrays([
        pa.nulls(size, f.type) if f.name not in columns
        else columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
        for f in schema
    ], schema=schema)


def _bucket_sums(texts: pa.Table, values: pa.Table) -> pa.Table:
    """The rows of texts as they are, and for each text with keys in the bucket the sums over them."""
    whole = texts.filter(texts.column("row").is_valid()).drop_columns(["bucket", "keys", "owners"])
    keys, owners = (texts.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "owners"))
    if not len(keys):
        return whole
    keys, known = keys.view(np.uint64), values.column("key").to_numpy().view(np.uint64)
    order = np.argsort(known)
    found = values.column("value").to_numpy()[order[np.searchsorted(known[order], keys)]]
    rows, owner = np.unique(owners, return_inverse=True)
    sums = _filled({"row": rows} | _sums(keys, found, owner, len(rows)), len(rows), whole.schema)
    return pa.concat_tables([whole, pa.Table.from_batches([sums])])


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """Score all texts by models of those where ``training`` is true.

    Columns: ``id_col``, ``training``, ``n_tokens`` (words and the end mark),
    ``n_known`` (those that occur in training texts), ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities of the whole text.
    ``frequent`` decides only where values are looked up, not the scores.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"), F.monotonically_increasing_id().alias("row"),
    )
    counts = landed(key_counts(rows), "string-counts")
    is_word = F.col("key") < 0
    size, tokens, vocabulary = (x or 0 for x in counts.agg(
        F.sum("n"), F.sum(F.when(is_word, F.col("trained"))), F.count_if(is_word & (F.col("trained") > 0))
    ).first())
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    values = landed(key_values(counts, buckets), "string-values")
    is_frequent = F.col("n") >= size / frequent
    top = values.where(is_frequent).select("key", "n", "value").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(FrequentValues(
        top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy(), top.column("value").to_numpy()
    ))
    kind = rows.schema["id"].dataType.simpleString()
    scored = f"row long, id {kind}, training boolean, n_tokens long, n_known long, part double, score double"
    spread_type = f"{scored}, bucket int, keys array<long>, owners array<long>"
    schema = to_arrow_schema(StructType.fromDDL(spread_type))

    def spread(batches):
        for batch in batches:
            yield from text_rows(batch, shared.value, buckets, schema)
            pa.default_memory_pool().release_unused()

    parts = (
        rows.mapInArrow(spread, spread_type).groupBy("bucket")
        .cogroup(values.where(~is_frequent).select("bucket", "key", "value").groupBy("bucket"))
        .applyInArrow(_bucket_sums, scored)
    )
    scale = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    sums = parts.groupBy("row").agg(
        F.max("id").alias("id"), F.max("training").alias("training"),
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "part", "score")),
    )
    return sums.select(
        F.col("id").alias(id_col), "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("part") - F.col("n_tokens") * scale).alias("base_score"), "score",
    )
