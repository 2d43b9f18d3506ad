"""Operators over the filing document store.

The store holds one document per filing: ticker, tahun, triwulan, file_info,
a facts map keyed ``<name>_<context>`` and a processing stamp, grouped in
collections named ``idx_lapkeu<tahun>TW<q>`` (scheduled loader) or
``Lapkeu<tahun>TW<q>`` (standalone loader).  A period's collection is one part of
the stored table, which an upsert replaces as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import hex_id, ustrip
from marketlake.operators.filings import FILING_KEY
from marketlake.schemas import FACTS_MAP

SCHEDULED_PREFIX = "idx_lapkeu"
STANDALONE_PREFIX = "Lapkeu"

STORE_COLUMNS = [
    "_id",
    "collection",
    "ticker",
    "tahun",
    "triwulan",
    "file_info",
    "facts",
    "processed_date",
]


def processed_time(store: DataFrame):
    """The processing stamp as a timestamp (ISO text with or without fractions)."""
    return F.try_to_timestamp(F.col("processed_date").getField("$date"))


def collection_name(tahun, triwulan, prefix: str = SCHEDULED_PREFIX):
    return F.concat(F.lit(prefix), tahun, triwulan)


def store_facts(store: DataFrame) -> DataFrame:
    """One row per entry of each stored document's facts map, values as stored."""
    rows = store.select(
        "_id", "collection", "ticker", "tahun", "triwulan", F.explode("facts").alias("fact_key", "f")
    )
    return rows.select(
        "_id",
        "collection",
        "ticker",
        "tahun",
        "triwulan",
        "fact_key",
        F.col("f.name").alias("name"),
        F.col("f.context").alias("context"),
        F.col("f.value").alias("value"),
    )


def _n_entries():
    return F.when(F.col("facts").isNull(), F.lit(0)).otherwise(F.size("facts"))


def store_collection_counts(store: DataFrame) -> DataFrame:
    """Per collection: loader, period, documents, tickers, fact entries, empty documents."""
    name = F.col("collection")
    period = F.regexp_extract(name, r"([0-9]{4})(TW[0-9])$", 0)
    counts = store.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.sum(_n_entries()).cast("long").alias("n_facts"),
        F.count(F.when(_n_entries() == 0, 1)).alias("n_empty"),
    )
    return counts.select(
        "collection",
        F.when(name.startswith(SCHEDULED_PREFIX), "scheduled")
        .when(name.startswith(STANDALONE_PREFIX), "standalone")
        .otherwise("other")
        .alias("loader"),
        F.when(period != "", F.substring(period, 1, 4)).alias("tahun"),
        F.when(period != "", F.substring(period, 5, 3)).alias("triwulan"),
        "n_docs",
        "n_tickers",
        "n_facts",
        "n_empty",
    )


def normalized_facts(facts):
    """Sorted (key, stripped value) pairs, keys with an empty value left out."""
    filled = F.map_filter(facts, lambda k, v: ustrip(v["value"]) != "")
    pairs = F.transform(
        F.map_entries(filled), lambda e: F.struct(e["key"].alias("k"), ustrip(e["value"]["value"]).alias("v"))
    )
    return F.coalesce(F.array_sort(pairs), F.array().cast("array<struct<k:string,v:string>>"))


def store_duplicate_filings(store: DataFrame) -> DataFrame:
    """Filings stored more than once, and whether all copies hold the same facts.

    Copies agree when the digests of their normalised fact lists are equal, which
    is tested as min == max per group: an ordinary aggregate that combines
    map-side, so a filing stored many times stays cheap.
    """
    docs = store.select(
        *FILING_KEY,
        "_id",
        "collection",
        F.struct(processed_time(store).alias("t"), F.col("_id").alias("i")).alias("order"),
        F.sha2(F.to_json(normalized_facts(F.col("facts"))), 256).alias("canon"),
    )
    grouped = docs.groupBy(*FILING_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_docs"),
        F.countDistinct("collection").cast("int").alias("n_collections"),
        F.max_by("_id", "order").alias("latest_id"),
        (F.min("canon") == F.max("canon")).alias("same_facts"),
    )
    return grouped.where(F.col("n_docs") >= 2)


def latest_documents(store: DataFrame, key=tuple(FILING_KEY)) -> DataFrame:
    """The latest stored document per key (by processing stamp, then greater _id)."""
    order = F.struct(processed_time(store).alias("t"), F.col("_id").alias("i"))
    doc = F.struct(*[c for c in STORE_COLUMNS])
    return store.groupBy(*key).agg(F.max_by(doc, order).alias("d")).select("d.*")


def keyed_documents(store: DataFrame) -> DataFrame:
    """Stored documents with a missing year or quarter read from their collection's name.

    ``reason`` says what a document's filing key still lacks; it is null when complete.
    """
    period = F.regexp_extract(F.col("collection"), r"([0-9]{4})(TW[1-4])\z", 0)
    named = F.when(period != "", period)
    return (
        store.withColumn("tahun", F.coalesce("tahun", F.substring(named, 1, 4)))
        .withColumn("triwulan", F.coalesce("triwulan", F.substring(named, 5, 3)))
        .withColumn(
            "reason",
            F.when(F.col("ticker").isNull(), "no_ticker").when(F.col("tahun").isNull() | F.col("triwulan").isNull(), "no_period"),
        )
    )


def stripped_facts(facts):
    """A facts map with every value stripped, null values as '' and a null map as an empty one."""
    cleaned = F.transform_values(
        facts,
        lambda _, fact: F.struct(
            ustrip(F.coalesce(fact["value"], F.lit(""))).alias("value"),
            fact["context"].alias("context"),
            fact["name"].alias("name"),
        ),
    )
    return F.coalesce(cleaned, F.create_map().cast(FACTS_MAP))


def consolidated_documents(keyed: DataFrame) -> DataFrame:
    """One current document per filing from all loaders' copies, in its period's collection.

    The copy with the latest processing stamp wins whole (a missing or unreadable
    stamp ranks lowest, equal ones go by ``_id``); facts of copies are never mixed.
    ``n_docs`` counts the copies.
    """
    order = F.struct(processed_time(keyed).alias("t"), F.col("_id").alias("i"))
    document = F.struct("_id", "file_info", "facts", "processed_date")
    merged = keyed.groupBy(*FILING_KEY).agg(
        F.max_by(document, order).alias("d"), F.count(F.lit(1)).cast("int").alias("n_docs")
    )
    facts = stripped_facts(F.col("d.facts"))
    return merged.select(
        "d._id",
        collection_name(F.col("tahun"), F.col("triwulan")).alias("collection"),
        *FILING_KEY,
        "d.file_info",
        facts.alias("facts"),
        "d.processed_date",
        "n_docs",
    )


def scheduled_base(store: DataFrame) -> DataFrame:
    """Base documents of the scheduled loader: each in its own period's collection."""
    own = store.where(F.col("collection") == collection_name(F.col("tahun"), F.col("triwulan")))
    return latest_documents(own)


def period_base(store: DataFrame, collection: str, key=tuple(FILING_KEY)) -> DataFrame:
    """Base documents of one collection, the latest per key."""
    return latest_documents(store.where(F.col("collection") == collection), key)


def merge_documents(
    winners: DataFrame, base: DataFrame, prefix: str = SCHEDULED_PREFIX, key=tuple(FILING_KEY)
) -> DataFrame:
    """Upsert decoded filings into base documents, one row per key.

    A winner replaces the base document wholly (facts it lacks are dropped):
    action 'updated'; a winner without base is 'inserted'; a base document
    without winner is 'kept'.  The result carries the store columns of the
    document to write plus action, n_facts and file_size.
    """
    new = winners.select(*key, F.struct(*FILING_KEY, "file_info", "facts", "processed_date").alias("new"))
    old = base.select(*key, F.struct(*STORE_COLUMNS).alias("old"))
    j = new.join(old, list(key), "full")
    has_new, has_old = F.col("new").isNotNull(), F.col("old").isNotNull()
    filing = {c: F.coalesce(F.col(f"new.{c}"), F.col(f"old.{c}")) for c in FILING_KEY}
    collection = F.coalesce(
        F.col("old.collection"), collection_name(filing["tahun"], filing["triwulan"], prefix)
    )
    facts = F.when(has_new, F.col("new.facts")).otherwise(F.col("old.facts"))
    file_info = F.when(has_new, F.col("new.file_info")).otherwise(F.col("old.file_info"))
    return j.select(
        F.coalesce(F.col("old._id"), hex_id(collection, *filing.values())).alias("_id"),
        collection.alias("collection"),
        *[value.alias(c) for c, value in filing.items()],
        file_info.alias("file_info"),
        facts.alias("facts"),
        F.when(has_new, F.col("new.processed_date"))
        .otherwise(F.col("old.processed_date"))
        .alias("processed_date"),
        F.when(has_new & has_old, "updated")
        .when(has_new, "inserted")
        .otherwise("kept")
        .alias("action"),
        F.when(facts.isNotNull(), F.size(facts)).alias("n_facts"),
        file_info.getField("file_size").alias("file_size"),
    )


def documents_to_write(merged: DataFrame, store: DataFrame, everything: bool = False) -> DataFrame:
    """Stored rows after an upsert: what it changed, and every other document as it is.

    A document goes only when a changed one takes its ``_id``; older copies of a
    filing and documents without a complete key stay.  Only collections that
    something changed in are returned, or all of them with ``everything`` (for a
    store that doesn't exist yet).
    """
    changed = merged.where(F.col("action") != "kept").select(*STORE_COLUMNS)
    others = store.select(*STORE_COLUMNS)
    if not everything:
        others = others.join(changed.select("collection").distinct(), "collection", "left_semi")
    kept = others.join(changed.select("collection", "_id"), ["collection", "_id"], "left_anti")
    return changed.unionByName(kept.select(*STORE_COLUMNS))


def restated_facts(winners: DataFrame, base: DataFrame) -> DataFrame:
    """Facts a reload would add, remove or change, filing by filing.

    Both documents of a filing meet in one row after a join on the filing
    key; the comparison runs over the union of their keys inside that row.
    """
    pair = winners.select(*FILING_KEY, F.col("facts").alias("new")).join(
        base.select(*FILING_KEY, F.col("facts").alias("old")), FILING_KEY
    )
    old = F.coalesce(F.col("old"), F.create_map().cast("map<string,struct<value:string,context:string,name:string>>"))
    keys = F.array_union(F.map_keys(F.col("new")), F.map_keys(old))
    rows = pair.select(*FILING_KEY, "new", old.alias("old"), F.explode(keys).alias("fact_key"))
    sides = rows.select(
        *FILING_KEY,
        "fact_key",
        F.try_element_at(F.col("old"), F.col("fact_key")).alias("o"),
        F.try_element_at(F.col("new"), F.col("fact_key")).alias("n"),
    )
    differs = (
        F.col("o").isNull()
        | F.col("n").isNull()
        | ~F.col("o.value").eqNullSafe(F.col("n.value"))
    )
    return sides.where(differs).select(
        *FILING_KEY,
        "fact_key",
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        F.col("o.value").alias("old_value"),
        F.col("n.value").alias("new_value"),
    )
