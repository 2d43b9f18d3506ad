"""Filing operators: validation, winner choice, fact tables and documents.

A *filing key* is (ticker, tahun, triwulan).  One filing may have landed
several times ("instance (1).zip", late restatements); the *winner* is its
latest archive that decodes, by modificationTime with the greater path as
tie-break.  The winner is chosen with one ``max_by`` aggregation per key,
which Spark combines map-side, so a filing downloaded many times never
gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import is_plain_number, ustrip
from marketlake.operators.decode import SCHEDULED

FILING_KEY = ["ticker", "tahun", "triwulan"]

INSTANCE_FILENAME = "instance.xbrl"
TAXONOMY_FILENAME = "Taxonomy.xsd"


def archive_validation(decoded: DataFrame) -> DataFrame:
    """Per archive: member, status, unzipped size and distinct fact keys when ok."""
    return decoded.select(
        "path",
        "ticker",
        "tahun",
        "triwulan",
        "member",
        "status",
        "instance_bytes",
        F.when(F.col("status") == "ok", F.col("n_keys")).alias("n_facts"),
    )


def reject_reasons(decoded: DataFrame) -> DataFrame:
    """Archives that cannot be decoded, with the stage that failed and why.

    'bad_xml' fails at the parse stage, 'not_zip' and 'no_instance' at the
    unzip stage.
    """
    return decoded.where(F.col("status") != "ok").select(
        "path",
        "ticker",
        "tahun",
        "triwulan",
        "modificationTime",
        F.when(F.col("status") == "bad_xml", "parse").otherwise("unzip").alias("stage"),
        F.col("status").alias("reason"),
    )


def newest(order_time: str = "modificationTime", order_path: str = "path") -> Column:
    """Ordering of archives: later landing first, then the greater path."""
    return F.struct(F.col(order_time), F.col(order_path))


def choose_winners(decoded: DataFrame) -> DataFrame:
    """One row per filing key: its newest decodable archive with the elements."""
    ok = decoded.where(F.col("status") == "ok")
    payload = F.struct("path", "modificationTime", "instance_bytes", "n_keys", "elements")
    return (
        ok.groupBy(*FILING_KEY)
        .agg(F.max_by(payload, newest()).alias("w"))
        .select(*FILING_KEY, "w.*")
    )


def latest_landed(scanned: DataFrame) -> DataFrame:
    """Newest finished archive per filing key, whatever its contents."""
    return scanned.groupBy(*FILING_KEY).agg(
        F.max_by(F.struct("path", "modificationTime"), newest()).alias("w"),
        F.count(F.lit(1)).cast("int").alias("n_archives"),
    ).select(*FILING_KEY, "w.path", "w.modificationTime", "n_archives")


def rejects_with_supersession(rejects: DataFrame, winners: DataFrame) -> DataFrame:
    """Mark rejects made harmless by a decodable archive that landed after them."""
    newest_ok = winners.select(
        *FILING_KEY,
        F.col("modificationTime").alias("ok_time"),
        F.col("path").alias("ok_path"),
    )
    joined = rejects.join(newest_ok, FILING_KEY, "left")
    later = F.struct("ok_time", "ok_path") > F.struct("modificationTime", "path")
    return joined.select(
        "path",
        "ticker",
        "tahun",
        "triwulan",
        "stage",
        "reason",
        F.coalesce(F.col("ok_time").isNotNull() & later, F.lit(False)).alias("superseded"),
    )


def raw_fact_elements(decoded: DataFrame) -> DataFrame:
    """Every fact element of every decodable archive, in document order."""
    ok = decoded.where(F.col("status") == "ok")
    rows = ok.select("path", "ticker", "tahun", "triwulan", F.inline("elements"))
    return rows.select(
        "path",
        "ticker",
        "tahun",
        "triwulan",
        "ordinal",
        "name",
        "context",
        "raw_text",
        ustrip(F.coalesce(F.col("raw_text"), F.lit(""))).alias("value"),
        F.concat(F.col("name"), F.lit("_"), F.col("context")).alias("fact_key"),
    )


def _kept(mode: str) -> str:
    return "last_any" if mode == SCHEDULED else "last_text"


def _value(raw_text: Column, mode: str) -> Column:
    # Scheduled filings store stripped text with missing text as ''; the
    # standalone reader keeps text as it is and never sees missing text here.
    return ustrip(F.coalesce(raw_text, F.lit(""))) if mode == SCHEDULED else raw_text


def winner_facts(winners: DataFrame, mode: str = SCHEDULED) -> DataFrame:
    """The long fact table: one row per filing key and fact key.

    The last element of a fact key in document order wins (under the
    standalone rule, the last one with text).  Deduplication is a filter on
    flags set while decoding, so this adds no shuffle.
    """
    kept = F.filter("elements", lambda e: e[_kept(mode)])
    rows = winners.select(*FILING_KEY, "path", F.inline(kept))
    return rows.select(
        *FILING_KEY,
        F.concat(F.col("name"), F.lit("_"), F.col("context")).alias("fact_key"),
        "path",
        "name",
        "context",
        _value(F.col("raw_text"), mode).alias("value"),
        "ordinal",
    )


def facts_map(elements: Column, mode: str = SCHEDULED) -> Column:
    """map<fact_key, {value, context, name}> of the kept elements; empty when none."""
    kept = F.filter(elements, lambda e: e[_kept(mode)])
    entries = F.transform(
        kept,
        lambda e: F.struct(
            F.concat(e["name"], F.lit("_"), e["context"]).alias("key"),
            F.struct(
                _value(e["raw_text"], mode).alias("value"),
                e["context"].alias("context"),
                e["name"].alias("name"),
            ).alias("value"),
        ),
    )
    return F.map_from_entries(entries)


def processed_now() -> Column:
    """{'$date': ISO-8601 local time of this run}, the store's processing stamp."""
    return F.struct(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("$date")
    )


def filing_documents(winners: DataFrame, mode: str = SCHEDULED) -> DataFrame:
    """Nest each winner's facts into one document with its envelope."""
    facts = facts_map(F.col("elements"), mode)
    return winners.select(
        *FILING_KEY,
        "path",
        "modificationTime",
        F.struct(
            F.lit(INSTANCE_FILENAME).alias("instance_filename"),
            F.lit(TAXONOMY_FILENAME).alias("taxonomy_filename"),
            F.col("instance_bytes").alias("file_size"),
        ).alias("file_info"),
        facts.alias("facts"),
    ).select(
        "*",
        F.size("facts").alias("n_facts"),
        processed_now().alias("processed_date"),
    )


def overwritten_facts(winners: DataFrame) -> DataFrame:
    """Fact keys shared by several elements of one winning instance.

    Shows the first value and the value kept, and how many distinct names
    collided on the key.  The winners are already partitioned by filing key,
    so grouping by filing key and fact key needs no further shuffle.
    """
    rows = winners.select(*FILING_KEY, F.inline("elements")).select(
        *FILING_KEY,
        F.concat(F.col("name"), F.lit("_"), F.col("context")).alias("fact_key"),
        "name",
        "ordinal",
        ustrip(F.coalesce(F.col("raw_text"), F.lit(""))).alias("value"),
    )
    grouped = rows.groupBy(*FILING_KEY, "fact_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_elements"),
        F.min_by("value", "ordinal").alias("first_value"),
        F.max_by("value", "ordinal").alias("kept_value"),
        F.size(F.collect_set("name")).alias("n_names"),
    )
    return grouped.where(F.col("n_elements") >= 2)


def fact_value_profile(facts: DataFrame) -> DataFrame:
    """Per concept name: filings, values, empty / numeric / text counts, longest value.

    Two-level aggregation: per filing and name first (on the existing filing
    key partitioning), then per name over the partial rows.
    """
    value = F.col("value")
    per_filing = facts.groupBy(*FILING_KEY, "name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(value == "", 1)).alias("n_empty"),
        F.count(F.when(is_plain_number(value), 1)).alias("n_numeric"),
        F.max(F.length(value)).alias("max_chars"),
    )
    return per_filing.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_empty").alias("n_empty"),
        F.sum("n_numeric").alias("n_numeric"),
        (F.sum("n_values") - F.sum("n_empty") - F.sum("n_numeric")).alias("n_text"),
        F.coalesce(F.max("max_chars"), F.lit(0)).cast("int").alias("max_chars"),
    )


def approx_distinct_fact_keys(winners: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct fact keys per period, with the exact count of filings.

    Each filing's keys go into an HLL sketch on the winners' own partitioning
    (no shuffle); the sketches of a period are then unioned, so only one small
    sketch per filing crosses the network.  lg_config_k 14 gives about 0.8%
    relative standard error.
    """
    keys = winners.select(
        *FILING_KEY,
        F.explode(
            F.transform(
                F.filter("elements", lambda e: e["last_any"]),
                lambda e: F.concat(e["name"], F.lit("_"), e["context"]),
            )
        ).alias("fact_key"),
    )
    per_filing = keys.groupBy(*FILING_KEY).agg(F.hll_sketch_agg("fact_key", lg_config_k).alias("sketch"))
    return per_filing.groupBy("tahun", "triwulan").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("n_filings"),
    )
