"""Filing loads: quarterly ingest, full backfill, rejects and JSON export.

A load decodes the candidate archives once, lands the decoded rows, and
from that landed copy derives the winners, the rejects and the upserted
documents.  The store's new collections become visible all at once
(``sinks.versions``), so a load that stops midway leaves the store as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.periods import period_of
from marketlake.operators import filings as ops
from marketlake.operators.decode import SCHEDULED, decode_archives
from marketlake.operators.filings import FILING_KEY
from marketlake.operators.store import (
    SCHEDULED_PREFIX,
    STANDALONE_PREFIX,
    documents_to_write,
    merge_documents,
    period_base,
    scheduled_base,
)
from marketlake.sinks.files import path_segment, write_text_files
from marketlake.sinks.tables import land
from marketlake.sinks.versions import newest_version, replace_parts
from marketlake.sources.archives import period_filter, scan_archives
from marketlake.sources.tickers import distinct_tickers
from marketlake.work import run_dir, run_folder

RESULT_COLUMNS = [*FILING_KEY, "action", "n_facts", "file_size", "facts"]


@dataclass
class FilingLoad:
    """Outputs of a filing load, each reading its landed table."""

    merged: DataFrame
    rejects: DataFrame
    missing: DataFrame | None
    store_path: str

    @property
    def result(self) -> DataFrame:
        """One row per filing of the load: what happened to it, and its facts."""
        return self.merged.select(*RESULT_COLUMNS)

    @property
    def loaded(self) -> DataFrame:
        """The documents that this load inserted or updated."""
        return self.merged.where(F.col("action") != "kept")


def decode_landed(scanned: DataFrame, path: str, mode: str = SCHEDULED) -> DataFrame:
    """Decode finished archives once into a table, where rejects are found without reading facts."""
    listing = scanned.select(
        "path", "ticker", "tahun", "triwulan", "modificationTime", "content"
    )
    return land(decode_archives(listing, mode), path)


def _load(
    decoded: DataFrame,
    base: DataFrame,
    store: DataFrame,
    out_dir: str,
    store_path: str,
    mode: str = SCHEDULED,
) -> tuple[DataFrame, DataFrame]:
    winners = ops.choose_winners(decoded)
    docs = ops.filing_documents(winners, mode)
    prefix = SCHEDULED_PREFIX if mode == SCHEDULED else STANDALONE_PREFIX
    # The standalone loader finds a stored document by its ticker alone.
    key = FILING_KEY if mode == SCHEDULED else ["ticker"]
    merged = land(merge_documents(docs, base, prefix, key), f"{out_dir}/merged")
    rejects = ops.rejects_with_supersession(ops.reject_reasons(decoded), winners)
    rejects = land(rejects, f"{out_dir}/rejects")
    new_store = newest_version(merged.sparkSession, store_path) is None
    replace_parts(documents_to_write(merged, store, everything=new_store), store_path, "collection")
    return merged, rejects


def filing_ingest(
    ticker_lines_tickers: DataFrame,
    listing: DataFrame,
    store: DataFrame,
    as_of: str,
    out_dir: str,
    store_path: str | None = None,
    mode: str = SCHEDULED,
    encoded: bool = False,
) -> FilingLoad:
    """Quarterly load of one period for the listed tickers.

    ``ticker_lines_tickers`` is the filing list read by position.  Archives of
    the run's period for listed tickers are decoded; per filing the newest
    decodable archive replaces the stored document of the period's collection
    or is inserted.  Rejected archives are quarantined with stage and reason,
    listed tickers with no archive are reported, and the period's collection
    is replaced in ``store_path``.  A rerun with the same input changes no
    facts.

    ``mode`` picks the reader: the scheduled loader (default) writes
    'idx_lapkeu<tahun>TW<q>'; the standalone loader reads only a top-level
    instance member, keeps values unstripped, drops elements without text and
    writes 'Lapkeu<tahun>TW<q>'.  ``encoded`` says that the listing's folders may have
    percent-encoded names.
    """
    tahun, triwulan = period_of(as_of)
    store_path = store_path or f"{out_dir}/store"
    listed = distinct_tickers(ticker_lines_tickers)
    scanned = period_filter(scan_archives(listing, encoded), tahun, triwulan).join(
        listed, "ticker", "left_semi"
    )
    landed = run_folder(out_dir, f"filings-{tahun}{triwulan}")
    decoded = decode_landed(scanned, f"{landed}/decoded", mode)
    prefix = SCHEDULED_PREFIX if mode == SCHEDULED else STANDALONE_PREFIX
    base = period_base(store, f"{prefix}{tahun}{triwulan}", FILING_KEY if mode == SCHEDULED else ["ticker"])
    merged, rejects = _load(decoded, base, store, landed, store_path, mode)
    landed_keys = decoded.select("ticker").distinct()
    missing = listed.join(landed_keys, "ticker", "left_anti").select(
        "ticker", F.lit(tahun).alias("tahun"), F.lit(triwulan).alias("triwulan")
    )
    missing = land(missing, f"{landed}/missing")
    return FilingLoad(merged, rejects, missing, store_path)


def load_decoded(decoded: DataFrame, store: DataFrame, out_dir: str, store_path: str | None = None) -> FilingLoad:
    """Upsert archives of any periods that are decoded and landed already."""
    store_path = store_path or f"{out_dir}/store"
    merged, rejects = _load(decoded, scheduled_base(store), store, run_folder(out_dir, "filings"), store_path)
    return FilingLoad(merged, rejects, None, store_path)


def filing_backfill(
    listing: DataFrame, store: DataFrame, out_dir: str, store_path: str | None = None
) -> FilingLoad:
    """Load every landed archive of every period into the scheduled collections.

    Standalone collections give no base documents; collections that get no
    winner are not rewritten.  A new store starts as a copy of ``store``.
    """
    decoded = decode_landed(scan_archives(listing), f"{run_folder(out_dir, 'backfill')}/decoded")
    return load_decoded(decoded, store, out_dir, store_path)


def backfill_documents(listing: DataFrame, store: DataFrame, fact_keys: str | None = None) -> DataFrame:
    """The rows a backfill would store, computed lazily without writing.

    One row per filing key in base or winners with its facts map; the input
    of the report and analysis queries that read "current filings".  With
    ``fact_keys``, a pattern that whole fact keys match, only such facts leave the
    decoder and the store's scan, so later shuffles carry no others.
    """
    decoded = decode_archives(
        scan_archives(listing).select(
            "path", "ticker", "tahun", "triwulan", "modificationTime", "content"
        ),
        fact_keys=fact_keys,
    )
    if fact_keys is not None:
        store = store.withColumn("facts", F.map_filter("facts", lambda key, _: key.rlike(f"^(?:{fact_keys})$")))
    docs = ops.filing_documents(ops.choose_winners(decoded))
    return merge_documents(docs, scheduled_base(store))


def archive_rejects(listing: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine archives that cannot be decoded, written to their own table."""
    landed = run_folder(out_dir, "rejects")
    decoded = decode_landed(scan_archives(listing), f"{landed}/decoded")
    winners = ops.choose_winners(decoded)
    rejects = ops.rejects_with_supersession(ops.reject_reasons(decoded), winners)
    return land(rejects, f"{landed}/rejects")


def export_filing_json(listing: DataFrame, out_root: str, mode: str = SCHEDULED) -> DataFrame:
    """Write each winning filing as '<tahun>/<triwulan>/<ticker>_<tahun>_<triwulan>.json'.

    Under the standalone reader's rules (``mode``) files are named
    '<ticker>.json' and hold unstripped values.

    Each file holds one UTF-8 JSON object (file_info, ticker, tahun,
    triwulan, facts, processed_date) with non-ASCII text written as is.
    Returns one row per file: ticker, tahun, triwulan, file_name, n_facts,
    file_size.  Characters that don't belong in a file name are percent-encoded.
    """
    decoded = decode_archives(
        scan_archives(listing).select(
            "path", "ticker", "tahun", "triwulan", "modificationTime", "content"
        ),
        mode,
    )
    return write_filing_json(ops.filing_documents(ops.choose_winners(decoded), mode), out_root, mode)


def write_filing_json(docs: DataFrame, out_root: str, mode: str = SCHEDULED) -> DataFrame:
    """Write filing documents as JSON files, once, and return a row for each file."""
    name = F.concat_ws("_", "ticker", "tahun", "triwulan") if mode == SCHEDULED else F.col("ticker")
    file_name = F.concat(path_segment(name), F.lit(".json"))
    doc = F.struct("file_info", "ticker", "tahun", "triwulan", "facts", "processed_date")
    rows = docs.select(
        *FILING_KEY,
        file_name.alias("file_name"),
        F.size("facts").alias("n_facts"),
        F.col("file_info.file_size").alias("file_size"),
        F.concat_ws("/", path_segment(F.col("tahun")), path_segment(F.col("triwulan")), file_name).alias("rel_path"),
        F.to_json(doc).alias("text"),
    )
    kept = [*FILING_KEY, "file_name", "n_facts", "file_size"]
    written = write_text_files(rows, out_root, keep=kept)
    return land(written.select(*kept), run_dir(written.sparkSession, "exported"))

