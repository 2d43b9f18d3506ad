"""Shards of equal size from documents whose copies stay together, by best-fit decreasing.

Documents with equal texts form a group that no shard boundary divides.  Groups enter
the shards in falling order of size, each the one with the least room that still
holds it, which a balanced tree over the remaining capacities finds.  Either the
capacity is given and the number of shards is what that takes, or the number is given
and the smallest capacity is searched that it can do with.

There are as many groups as texts, so they are never packed one by one on one machine.
Groups above a small share of the total, of which there can only be few, enter by
themselves.  All others are bundled by a hash of their text within each band of text
sizes, the smaller the texts the smaller the bundles, so that the last ones fill up the
gaps.  ``ITEMS`` per shard and band bounds what reaches the driver, whatever the input.
Documents look their shard up in the packed list; only counts are shuffled for slots.

A document's size is that of its UTF-8 text plus ``overhead``.  A null text counts as
empty.  A group larger than a shard gets a shard for itself.  Repeated rows count each;
null ids are carried through; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import landed, spare_name

# Packed items per shard in each band of text sizes; more of them pack tighter.
ITEMS = 32
# How close the search comes to the smallest capacity, as a share of it.
PRECISION = 1 / 16384


class RoomTree:
    """A set of whole numbers as a balanced tree of 64-way nodes, for finding the next larger one."""

    def __init__(self, largest: int):
        self._levels: list[dict[int, int]] = [{} for _ in range(max(1, -(-largest.bit_length() // 6)))]

    def add(self, key: int) -> None:
        for level in self._levels:
            node, child = key >> 6, key & 63
            held = level.get(node, 0)
            level[node] = held | 1 << child
            if held:
                return
            key = node

    def remove(self, key: int) -> None:
        for level in self._levels:
            node, child = key >> 6, key & 63
            level[node] &= ~(1 << child)
            if level[node]:
                return
            key = node

    def ceiling(self, key: int) -> int | None:
        """The smallest number held that isn't below ``key``."""
        for depth, level in enumerate(self._levels):
            later = level.get(key >> 6, 0) >> (key & 63)
            if later:
                key += (later & -later).bit_length() - 1
                for lower in reversed(self._levels[:depth]):
                    key = key << 6 | (lower[key] & -lower[key]).bit_length() - 1
                return key
            key = (key >> 6) + 1
        return None


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item; ``sizes`` fall, and items above the capacity get bins of their own."""
    tree, open_bins, bins, count = RoomTree(capacity), {}, [], 0
    for size in sizes:
        room = tree.ceiling(size)
        if room is None:
            place, left, count = count, capacity - size, count + 1
        else:
            same = open_bins[room]
            place, left = same.pop(), room - size
            if not same:
                tree.remove(room)
        if left >= 0:
            same = open_bins.setdefault(left, [])
            if not same:
                tree.add(left)
            same.append(place)
        bins.append(place)
    return bins


def equal_bins(sizes: list[int], bins: int) -> list[int]:
    """Bin of each item, at most ``bins`` of them, with nearly the smallest capacity that does.

    Items above an equal share of what is left take bins of their own first.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(len(sizes), bins - 1) and sizes[alone] * (bins - alone) >= rest:
        rest -= sizes[alone]
        alone += 1
    items, bins = sizes[alone:], bins - alone
    if not items:
        return list(range(alone))
    # With room for the largest item beyond an equal share, every item fits somewhere.
    low = max(-(-rest // bins), items[0])
    high = -(-rest // bins) + items[0]
    found = best_fit(items, high)
    while high - low > low * PRECISION:
        middle = (low + high) // 2
        tried = best_fit(items, middle)
        if max(tried) < bins:
            found, high = tried, middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + place for place in found)]


@dataclass
class ShardPlan:
    """Shards of large groups by digest, those of bundles, and how many bundles each band of sizes has."""

    groups: DataFrame
    bundles: DataFrame
    spread: list[int]


def bundle_of(spread: list[int], size: Column, digest: Column) -> tuple[Column, Column]:
    """Band of a text's size, and the text's bundle therein."""
    band = F.length(F.bin(size))
    bundles = F.element_at(F.array(*map(F.lit, spread)), band)
    return band, F.pmod(F.xxhash64(digest), bundles).cast("int")


def text_key(text: Column) -> Column:
    """Digest that equal texts share."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def text_size(text: Column, overhead: int) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def plan_shards(keyed: DataFrame, shards: int | None = None, capacity: int | None = None) -> ShardPlan:
    """Pack the groups of a frame with ``digest`` and ``size``; give either ``shards`` or ``capacity``."""
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    spark = keyed.sparkSession
    groups = landed(
        keyed.groupBy("digest").agg(F.max("size").alias("size"), F.sum("size").alias("bytes")), "text-groups"
    )
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    items = ITEMS * (shards or -(-total // capacity) or 1)
    large = groups.where(F.col("bytes") * items > total)
    others = groups.where(F.col("bytes") * items <= total)
    bands = dict(others.groupBy(F.length(F.bin("size")).alias("band")).agg(F.sum("bytes")).collect())
    spread, below = [1] * 64, 0
    for band in sorted(bands):
        below += bands[band]
        spread[band - 1] = -(-items * bands[band] // below)
    band, bundle = bundle_of(spread, F.col("size"), F.col("digest"))
    bundled = others.groupBy(band.alias("band"), bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes"))
    packed = [(r.bytes, bytes(r.digest), 0, 0) for r in large.select("bytes", "digest").collect()]
    packed += [(r.bytes, b"", r.band, r.bundle) for r in bundled.collect()]
    packed.sort(key=lambda item: (-item[0], item[1:]))
    sizes = [item[0] for item in packed]
    places = equal_bins(sizes, shards) if shards else best_fit(sizes, capacity)
    groups = [(bytearray(item[1]), shard) for item, shard in zip(packed, places) if item[1]]
    bundles = [(*item[2:], shard) for item, shard in zip(packed, places) if not item[1]]
    return ShardPlan(
        spark.createDataFrame(groups, "digest binary, shard int"),
        spark.createDataFrame(bundles, "band int, bundle int, shard int"),
        spread,
    )


def with_shards(docs: DataFrame, plan: ShardPlan, digest: str, size: str, shard: str = "shard") -> DataFrame:
    """The rows with their shard, looked up in the plan; both lists are bounded by it."""
    names = [spare_name(docs, f"{shard}_{part}") for part in ("band", "bundle", "group", "rest")]
    band, bundle = bundle_of(plan.spread, F.col(size), F.col(digest))
    groups = plan.groups.select(F.col("digest").alias(digest), F.col("shard").alias(names[2]))
    bundles = plan.bundles.toDF(names[0], names[1], names[3])
    return (
        docs.withColumns({names[0]: band, names[1]: bundle})
        .join(F.broadcast(groups), digest, "left")
        .join(F.broadcast(bundles), names[:2], "left")
        .withColumn(shard, F.coalesce(names[2], names[3]))
        .drop(*names)
    )


def shard_documents(
    docs: DataFrame, shards: int | None = None, capacity: int | None = None, id_col: str = "doc_id",
    text_col: str = "text", overhead: int = 16,
) -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and its ``slot`` there.

    Slots count from 0 without gaps, in the order of the table's rows.
    """
    text = F.col(text_col)
    keyed = landed(
        docs.select(
            F.col(id_col).alias("id"),
            text_size(text, overhead).alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            text_key(text).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("part", F.shiftright("row", 33)),
        "text-sizes",
    )
    placed = with_shards(keyed, plan_shards(keyed, shards, capacity), "digest", "size")
    # Rows are numbered within the part of the table that they came from, and parts by their counts.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return placed.withColumn("within", within).join(starts, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int | None = None, capacity: int | None = None, text_col: str = "text",
    overhead: int = 16,
) -> None:
    """Write the documents as Parquet with one folder per shard, copies of a text side by side."""
    digest, size, shard = (spare_name(docs, name) for name in ("digest", "size", "shard"))
    keyed = docs.withColumns({digest: text_key(F.col(text_col)), size: text_size(F.col(text_col), overhead)})
    narrow = landed(keyed.select(F.col(digest).alias("digest"), F.col(size).alias("size")), "text-sizes")
    placed = with_shards(keyed, plan_shards(narrow, shards, capacity), digest, size, shard)
    placed.drop(digest, size).hint("rebalance", shard).write.partitionBy(shard).parquet(path)
