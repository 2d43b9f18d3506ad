"""Near-duplicate documents: an exact Jaccard self-join on word shingles by PartEnum signatures.

Two documents link when their sets of distinct word shingles have a Jaccard
similarity of at least ``similarity`` percent.  Such sets have close sizes and
differ in few shingles, so:

* set sizes fall into bands, and linked sets lie in the same or adjoining bands;
* each band divides the domain of shingles into partitions.  A set has one
  signature for each partition that it has shingles in, made of those shingles.
  With more such partitions than the shingles it may differ in, at least one of
  them is equal in any linked set, and the two share its signature.  A set with
  too few (a tiny one) is divided anew by another hash until it has enough;
* shingles that very many documents share would put all of those documents into
  one group, so the first division leaves them out, which keeps the argument
  above; a set made of little else goes on to a division of all its shingles.

Sets that share a signature are candidates.  Small groups give their pairs.  A
large group first gives each member's pair with one of them, and after those
links are known only pairs from different components are looked at, so a
group of thousands of copies costs about as many comparisons as it has members.
Candidates are thinned out by histograms of their shingles, whose distance is
never larger than that of the sets, and the rest are compared exactly.  No link
is lost on the way.

Documents with equal sets are one node from the start, and only the first has signatures.  A null or empty text, or
one of white space, has an empty set and links with nothing.  A text with fewer
words than a shingle has its word sequence as its only shingle.  Rows repeated
with one id give one result each; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.frames import landed
from marketlake.llm.shingles import shingle_sets
from marketlake.llm.text_arrays import mixed, steps, text_bytes

WORDS = 5
SIMILARITY = 75
# A shingle in more than this share of the documents counts as common.
COMMON_SHARE = 1 / 1000
MOST_COMMON = 100_000
# Signatures that one task groups at a time.
BUCKET_SIGNATURES = 4_000_000
LEAST_BUCKETS = 32
# Groups up to this size give all their pairs at once.
SMALL_GROUP = 4
# Orders by which large groups choose the member that the others are paired with; a power of two.
PIVOTS = 2
# Closest others that a member of a large group is compared with before all others are.
NEAREST = 2
# Members of a large group that are compared in one task.
BLOCK_MEMBERS = 2000
# Ids that are broadcast at most to pick documents; beyond it they are joined by a shuffle.
BROADCAST_IDS = 2_000_000
DIVISIONS = 8

_TAG, _PART = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Bands:
    """Size bands for a similarity in percent, with the number of partitions of each."""

    similarity: int
    tops: np.ndarray
    partitions: np.ndarray

    @classmethod
    def of(cls, similarity: int, largest: int = 1 << 40) -> Bands:
        tops = [1]
        while tops[-1] < largest:
            tops.append((tops[-1] + 1) * 100 // similarity)
        tops = np.array(tops)
        differing = 2 * tops * (100 - similarity) / (100 + similarity)
        return cls(similarity, tops, np.ceil(1.17 * differing + 2 * np.sqrt(tops)).astype(np.int64) + 1)

    def most_differing(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Shingles that sets of these sizes may differ in from a linked set of the band."""
        partner = np.minimum(sizes * 100 // self.similarity, self.tops[band])
        return (sizes + partner) * (100 - self.similarity) // (100 + self.similarity)


def signatures(shingles: np.ndarray, offsets: np.ndarray, common: np.ndarray, bands: Bands):
    """Signatures of all sets, and for each the index of its set."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = np.ones(len(shingles), bool)
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
    own_band = np.searchsorted(bands.tops, sizes)
    found, owners = [], []
    for above in (0, 1):  # linked sets meet in the band of the larger one
        band = own_band + above
        allowed = bands.most_differing(sizes, band)
        open_sets = sizes > 0
        for division in range(DIVISIONS):
            chosen = open_sets[owner] & rare if division == 0 else open_sets[owner]
            who = owner[chosen]
            values = mixed(shingles[chosen] ^ np.uint64(division << 40))
            counts = np.where(open_sets, bands.partitions[band], 0)
            base = np.cumsum(counts) - counts
            part = ((values >> np.uint64(32)) * counts[who].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(counts.sum(), np.uint64)
            np.add.at(sums, base[who] + part, values)
            full = np.flatnonzero(sums)
            holder = np.searchsorted(base + counts, full, "right")
            label = (full - base[holder]).astype(np.uint64) * _PART
            label += (band[holder] * DIVISIONS + division).astype(np.uint64) * _TAG
            found.append(mixed(sums[full] + label))
            owners.append(holder)
            open_sets = open_sets & (np.bincount(holder, minlength=len(sizes)) <= allowed)
            if not open_sets.any():
                break
        rest = np.flatnonzero(open_sets)
        found.append(mixed(band[rest].astype(np.uint64) * _TAG))
        owners.append(rest)
    return np.concatenate(found), np.concatenate(owners)


def _histogram(shingles: np.ndarray) -> bytes:
    """Counts of shingles by their leading bits, up to 255; at most about one shingle for each cell."""
    bits = max(4, int(len(shingles)).bit_length())
    cells = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(cells, 255).astype(np.uint8).tobytes()


def _distance(one: np.ndarray, other: np.ndarray) -> int:
    """At most the number of shingles that two sets differ in, from their histograms."""
    while len(one) > len(other):
        one = one.reshape(-1, 2).sum(1)
    while len(other) > len(one):
        other = other.reshape(-1, 2).sum(1)
    return int(np.abs(one - other).sum())


def _cells(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).astype(np.int32)


def _set_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit value for each set; equal sets have equal values."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + _TAG), dtype=np.uint64)])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _sets_of(batch: pa.RecordBatch, column: str, words: int):
    """Shingle sets of a batch in steps of bounded size, with the rows of each step."""
    data, offsets = text_bytes(batch.column(column))
    for i, j in steps(offsets):
        yield i, j, *shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], words)


def shingle_profiles(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document: ``id``, ``size``, ``key`` of its set and ``histogram``.

    ``docs`` has ``id`` and ``text``.  Rows without histogram carry the shingles
    that were frequent in one batch, in ``key``, and their counts, in ``size``.
    """

    def profiles(batches):
        names = ["id", "size", "key", "histogram"]
        for batch in batches:
            seen = []
            for i, j, shingles, offsets in _sets_of(batch, "text", words):
                parts = [_histogram(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i), pa.array(np.diff(offsets)),
                     pa.array(_set_keys(shingles, offsets)), pa.array(parts, pa.binary())], names)
                seen.append(shingles)
            for part in range(8 if seen else 0):  # an eighth of the domain at a time, to save memory
                values = np.concatenate([s[s >> np.uint64(61) == part] for s in seen])
                values, counts = np.unique(values, return_counts=True)
                often = counts >= max(3, COMMON_SHARE * batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(often.sum(), batch.schema.field("id").type), pa.array(counts[often]),
                     pa.array(values[often].view(np.int64)), pa.nulls(often.sum(), pa.binary())], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(profiles, f"id {kind}, size long, key long, histogram binary")


def _without_copies(docs: DataFrame, filled: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents without those whose id is the first of no distinct set.

    Signatures of copies would only repeat those of the first document, and all
    copies of a text would meet in the same buckets.
    """
    copies = landed(filled.select("id").distinct().join(sets, F.col("id") == F.col("first_id"), "left_anti")
                    .where("id is not null").select("id"), "equal-sets")
    if copies.count() <= BROADCAST_IDS:
        copies = F.broadcast(copies)
    return docs.join(copies, "id", "left_anti")


def _signature_rows(docs: DataFrame, common: np.ndarray, buckets: int, words: int, bands: Bands) -> DataFrame:
    """Signatures by bucket: one row for each set and bucket, with the key of the set."""

    def rows(batches):
        for batch in batches:
            for _, _, shingles, offsets in _sets_of(batch, "text", words):
                found, owner = signatures(shingles, offsets, common, bands)
                place = owner * buckets + (found % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                place, found = place[order], found[order]
                first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
                ends = np.append(first, len(place)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((place[first] % buckets).astype(np.int32)),
                     pa.array(_set_keys(shingles, offsets)[place[first] // buckets]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))],
                    ["bucket", "key", "signatures"])

    return docs.select("text").mapInArrow(rows, "bucket int, key long, signatures array<long>")


def _group_candidates(table: pa.Table) -> pa.Table:
    """Candidate pairs of one bucket; in large groups, each member ``a`` with the group's ``b``."""
    lists = table.column("signatures").combine_chunks()
    values = lists.flatten().to_numpy()
    order = np.argsort(values)
    values = values[order]
    same = values[1:] == values[:-1]
    shared = np.append(same, False) | np.append(False, same)
    values, order = values[shared], order[shared]
    keys = table.column("key").to_numpy()[np.searchsorted(lists.offsets.to_numpy(), order, "right") - 1]
    order = np.lexsort((keys, values))
    values, keys = values[order], keys[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (keys[1:] != keys[:-1])
    values, keys = values[new], keys[new]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    sizes = np.diff(np.append(first, len(values)))
    size, rank = np.repeat(sizes, sizes), np.arange(len(values)) - np.repeat(first, sizes)
    pairs = [np.zeros((0, 2), np.int64)]
    for gap in range(1, SMALL_GROUP):
        left = np.flatnonzero((size <= SMALL_GROUP) & (rank + gap < size))
        pairs.append(np.column_stack([keys[left], keys[left + gap]]))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    keys, values = keys[size > SMALL_GROUP], values[size > SMALL_GROUP]
    # Groups of the same sets mostly agree on the member that the others are paired with.
    turn = (values & (PIVOTS - 1)).astype(np.uint64) << np.uint64(32)
    order = np.lexsort((mixed(keys.view(np.uint64) ^ turn), values))
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    pivot = np.repeat(keys[first], np.diff(np.append(first, len(values))))
    return pa.table({
        "a": np.concatenate([pairs[:, 0], keys]),
        "b": np.concatenate([pairs[:, 1], pivot]),
        "large": np.repeat([False, True], [len(pairs), len(keys)]),
    })


def _both_sides(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs with the facts of both keys, as columns named ``a_...`` and ``b_...``."""
    for side in ("a", "b"):
        named = facts.select(*(F.col(c).alias(side if c == "key" else f"{side}_{c}") for c in facts.columns))
        pairs = pairs.join(named, side)
    return pairs


def _plausible(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs whose histograms don't rule out a link."""

    @F.arrow_udf("long")
    def distance(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([_distance(_cells(x.as_py()), _cells(y.as_py())) for x, y in zip(one, other)], pa.int64())

    near = _both_sides(pairs, sets).where(
        (100 * F.least("a_size", "b_size") >= similarity * F.greatest("a_size", "b_size"))
    )
    most = (F.col("a_size") + F.col("b_size")) * (100 - similarity)
    return near.where(distance("a_histogram", "b_histogram") * (100 + similarity) <= most).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs whose sets reach the similarity, by comparing the whole sets."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    wanted = landed(keys.join(sets.select("key", "first_id"), "key"), "compared-sets")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, docs.id == F.col("first_id")).select("key", "text")

    def shingles_of(batches):
        for batch in batches:
            for i, j, shingles, offsets in _sets_of(batch, "text", words):
                mine = _set_keys(shingles, offsets)
                keys = batch.column("key").slice(i, j - i).to_numpy()
                parts = [shingles[a:b].tobytes() if k == m else None
                         for a, b, k, m in zip(offsets, offsets[1:], keys, mine)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(parts, pa.binary())], ["key", "shingles"])

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        def link(x, y):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            return 100 * both >= similarity * (len(x) + len(y) - both)

        return pa.array([link(x.as_py(), y.as_py()) for x, y in zip(one, other)], pa.bool_())

    # Rows with a repeated id may hold other texts; those have another key.
    whole = landed(
        texts.mapInArrow(shingles_of, "key long, shingles binary").where("shingles is not null"), "shingle-sets"
    )
    return _both_sides(pairs, whole).where(similar("a_shingles", "b_shingles")).select("a", "b").distinct()


def _across_components(
    members: DataFrame, links: DataFrame, sets: DataFrame, similarity: int, nearest: int | None = None
) -> DataFrame:
    """Plausible pairs from large groups whose members aren't connected yet.

    Groups with the same leader are looked at together, so that two sets that share
    many signatures are compared once and not for each of them.  With ``nearest``
    each member gives its pairs with that many of the closest others only.
    """
    roots = connected_components(links).withColumnRenamed("node", "key")
    labelled = members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = labelled.groupBy("leader").agg(
        F.count(F.lit(1)).alias("members"), F.min("root").alias("low"), F.max("root").alias("high")
    ).where("low != high")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    block = F.pmod(F.xxhash64("key"), blocks).cast("int")
    spread = (
        labelled.join(groups, "leader")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("leader", "key", "root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
        .join(sets.select("key", "size", "histogram"), "key")
    )

    def compare(table: pa.Table) -> pa.Table:
        keys, roots, sizes = (table.column(c).to_numpy() for c in ("key", "root", "size"))
        cells = [_cells(h.as_py()) for h in table.column("histogram")]
        width = min(map(len, cells))
        cells = np.stack([c.reshape(width, -1).sum(1, dtype=np.int32) for c in cells])
        coarse = cells.reshape(len(keys), -1, 8).sum(2, dtype=np.int32)
        pairs = []
        for i in range(len(keys) - 1):
            rest = np.flatnonzero(roots[i + 1 :] != roots[i]) + i + 1
            total = (sizes[rest] + sizes[i]) * (100 - similarity)
            # Eight cells at a time rule most pairs out; single cells decide on the others.
            maybe = np.abs(coarse[rest] - coarse[i]).sum(1) * (100 + similarity) <= total
            rest, total = rest[maybe], total[maybe]
            apart = np.abs(cells[rest] - cells[i]).sum(1)
            near = np.flatnonzero(apart * (100 + similarity) <= total)
            if nearest is not None and len(near) > nearest:
                near = near[np.argpartition(apart[near], nearest)[:nearest]]
            near = rest[near]
            pairs.append(np.column_stack([np.minimum(keys[near], keys[i]), np.maximum(keys[near], keys[i])]))
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *pairs])
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return spread.groupBy("leader", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def link_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, its own included.
    """
    bands = Bands.of(similarity)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = landed(shingle_profiles(texts, words), "shingle-profiles")
    profiles = found.where("histogram is not null")
    filled = profiles.where("size > 0")
    totals = profiles.agg(F.count(F.lit(1)), F.sum("size")).first()
    common = (
        found.where("histogram is null").groupBy("key").agg(F.sum("size").alias("n"))
        .where(F.col("n") >= COMMON_SHARE * totals[0] / 2).orderBy(F.desc("n"), "key").limit(MOST_COMMON).toArrow()
    )
    common = np.sort(common.column("key").to_numpy().view(np.uint64))
    # Each set has somewhat fewer signatures than shingles.
    buckets = max(LEAST_BUCKETS, (totals[1] or 0) // BUCKET_SIGNATURES)
    sets = landed(
        filled.groupBy("key").agg(F.min("id").alias("first_id"), F.first("size").alias("size"),
                                  F.first("histogram").alias("histogram")),
        "distinct-sets",
    )
    candidates = landed(
        _signature_rows(_without_copies(texts, filled, sets), common, buckets, words, bands)
        .groupBy("bucket").applyInArrow(_group_candidates, "a long, b long, large boolean"),
        "candidate-pairs",
    )
    pairs = candidates.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = landed(_linked(landed(_plausible(pairs, sets, similarity), "plausible-pairs"), texts, sets, words, similarity), "links")
    members = candidates.where("large").select(F.col("b").alias("leader"), F.col("a").alias("key")).distinct()
    if not members.isEmpty():
        # Links with the closest others join most of a large group; then all pairs that are left count.
        for nearest in (NEAREST, None):
            more = landed(_across_components(members, links, sets, similarity, nearest), "plausible-pairs")
            links = landed(links.union(_linked(more, texts, sets, words, similarity)), "links")
    roots = connected_components(links).withColumnRenamed("node", "key")
    labelled = filled.join(roots, "key", "left").select("id", "size", F.coalesce("root", "key").alias("root"))
    firsts = labelled.groupBy("root").agg(F.min("id").alias("component_id"))
    whole = labelled.join(firsts, "root").select("id", "size", "component_id")
    return whole.union(profiles.where("size = 0").select("id", "size", "id")).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input with one document of each group of links: the one with the smallest id.

    Rows are told apart by id: rows that repeat an id stay or go together, and
    rows without an id stay.
    """
    groups = link_groups(docs, id_col, text_col, **options)
    later = landed(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), "later-copies")
    if later.count() <= BROADCAST_IDS:
        later = F.broadcast(later)
    return docs.join(later, id_col, "left_anti").select(*docs.columns)
