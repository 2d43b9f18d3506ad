"""Acquisition: download filing archives and ask the market-data provider for bars.

Fetching is a side effect, so each fetch job runs once over a manifest that
Spark spreads across a chosen number of tasks (the concurrency the remote
site tolerates); each task paces its own requests.  A failure is a row with
a reason, never a failed job, and the caller lands the output once before
anything else reads it, so retries and second actions do not fetch again.

The transport is injected: ``fetch(url, timeout) -> bytes`` for archives and
``provider(symbol) -> list[dict]`` for price replies.  The defaults read
URLs with the standard library (``http(s)://`` and ``file://``).
"""

from __future__ import annotations

import hashlib
import json
import sys
import time
import urllib.request
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import PRICE_REPLIES
from marketlake.sinks.paths import open_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_ARCHIVE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("tahun", T.StringType()),
        T.StructField("triwulan", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("length", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

PROVIDER_REPLY = T.StructType(
    [*PRICE_REPLIES.fields, T.StructField("ticker", T.StringType()), T.StructField("reason", T.StringType())]
)

# Rows of replies that a task hands on together.
HANDED_ROWS = 1000

REPLY_FIELDS = [
    "bar_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
    "dividends",
    "stock_splits",
]


def read_url(url: str, timeout: float) -> bytes:
    """Bytes behind an address: http, https and file URLs, or any storage that Arrow reaches."""
    if url.partition("://")[0] not in ("http", "https", "file"):
        filesystem, name = open_folder(url)
        with filesystem.open_input_stream(name) as source:
            return source.read()
    with urllib.request.urlopen(url, timeout=timeout) as reply:
        return reply.read()


def remembering(fetch, folder: str):
    """A fetch that keeps every answer in a shared folder, by the digest of its address.

    A task that runs again after a lost executor reads what it had already fetched
    instead of asking the site once more.  Failures aren't kept.
    """

    def fetch_once(url: str, timeout: float) -> bytes:
        filesystem, base = open_folder(folder)
        name = f"{base}/{hashlib.sha256(url.encode()).hexdigest()}"
        if filesystem.get_file_info(name).is_file:
            with filesystem.open_input_stream(name) as kept:
                return kept.read()
        content = fetch(url, timeout)
        filesystem.create_dir(base, recursive=True)
        # A name appears only once its file is whole.
        part = f"{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(part) as out:
            out.write(content)
        filesystem.move(part, name)
        return content

    return fetch_once


def _fetch_archives(fetch, timeout: float, pause: float):
    types = [pa.string()] * 4 + [pa.timestamp("us", "UTC"), pa.binary(), pa.int64(), pa.string()]
    schema = pa.schema(list(zip(FETCHED_ARCHIVE.names, types)))

    def run(batches):
        first = True
        for batch in batches:
            for row in batch.to_pylist():
                if not first and pause > 0:
                    time.sleep(pause)
                first = False
                stamp = datetime.now(timezone.utc)
                try:
                    content = fetch(row["url"], timeout)
                    reason = None if content else "empty"
                except Exception as exc:
                    content, reason = None, f"{type(exc).__name__}: {exc}"
                length = len(content) if content is not None else None
                fetched = row | {"fetched_at": stamp, "content": content, "length": length, "reason": reason}
                # One archive at a time, so a task never holds more.
                yield pa.RecordBatch.from_pylist([fetched], schema)

    return run


def fetch_filing_archives(
    manifest: DataFrame,
    fetch=read_url,
    timeout: float = 30.0,
    pause: float = 2.0,
    concurrency: int = 1,
) -> DataFrame:
    """Download each manifest URL, at most ``concurrency`` requests at a time.

    Output per manifest row: the bytes (content) or a failure reason, with
    the fetch time.  Land the result before reading it twice.
    """
    rows = manifest.select("ticker", "tahun", "triwulan", "url").repartition(concurrency)
    return rows.mapInArrow(_fetch_archives(fetch, timeout, pause), FETCHED_ARCHIVE)


def folder_provider(base_url: str, timeout: float = 30.0):
    """A provider that replays replies saved as '<base_url>/<symbol>.json'.

    Each file holds a JSON list of reply rows with the provider's fields.
    """

    def provider(symbol: str) -> list[dict]:
        return json.loads(read_url(f"{base_url.rstrip('/')}/{symbol}.json", timeout))

    return provider


def folder_day_provider(base_url: str, timeout: float = 30.0):
    """A provider that replays one day's replies, saved as '<base_url>/<symbol>/<YYYY-MM-DD>.json'."""

    def provider(symbol: str, day) -> list[dict]:
        return json.loads(read_url(f"{base_url.rstrip('/')}/{symbol}/{day}.json", timeout))

    return provider


def _reply_id(symbol: str, bar_date: str, fetched_at: datetime) -> int:
    digest = hashlib.sha256(f"{symbol}|{bar_date}|{fetched_at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def _number(value) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _fetch_bars(provider, suffix: str, pause: float):
    schema = pa.schema([(name, pa.string()) for name in ("ticker", "symbol", "bar_date", "fetched_at", "reason")]
                       + [("fetch_id", pa.int64())] + [(name, pa.float64()) for name in REPLY_FIELDS[1:]])

    def run(batches):
        first, out = True, []
        for batch in batches:
            for ticker, *day in zip(*(column.to_pylist() for column in batch.columns)):
                if not first and pause > 0:
                    time.sleep(pause)
                first = False
                symbol = f"{ticker}{suffix}"
                stamp = datetime.now(timezone.utc)
                base = {"ticker": ticker, "symbol": symbol, "fetched_at": stamp.isoformat()}
                base["bar_date"] = str(day[0]) if day else None
                try:
                    replies, reason = provider(symbol, *day) or [], "empty"
                except Exception as exc:
                    replies, reason = [], f"{type(exc).__name__}: {exc}"
                if not replies:
                    out.append({**base, "reason": reason})
                for reply in replies:
                    row = base | {name: _number(reply.get(name)) for name in REPLY_FIELDS[1:]}
                    bar_date = reply.get("bar_date")
                    row["bar_date"] = None if bar_date is None else str(bar_date)
                    row["fetch_id"] = reply.get("fetch_id", _reply_id(symbol, str(bar_date), stamp))
                    if "fetched_at" in reply:
                        row["fetched_at"] = datetime.fromisoformat(reply["fetched_at"]).isoformat()
                    out.append(row)
                # Handing rows on costs far more than a row itself.
                if len(out) >= HANDED_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    types = {field.name: field.dataType for field in PROVIDER_REPLY}
    texts = {"fetched_at": T.StringType()}
    return run, T.StructType([T.StructField(name, texts.get(name, types[name])) for name in schema.names])


def _provider_replies(wanted: DataFrame, provider, run_date, suffix: str, pause: float) -> DataFrame:
    rows = wanted.mapInArrow(*_fetch_bars(provider, suffix, pause))
    given = {"fetched_at": F.col("fetched_at").cast("timestamp"), "run_date": F.lit(run_date).cast("date")}
    return rows.select(*(given.get(name, F.col(name)).alias(name) for name in PROVIDER_REPLY.fieldNames()))


def fetch_price_bars(
    tickers: DataFrame,
    provider,
    run_date,
    suffix: str = ".JK",
    pause: float = 2.0,
    concurrency: int = 1,
) -> DataFrame:
    """Ask the provider for each listed ticker's latest bars, paced per task.

    One row per reply bar in the landed-reply schema, or one row with a
    reason for a ticker whose request failed or came back empty.
    """
    listed = tickers.select("ticker").distinct().repartition(concurrency)
    return _provider_replies(listed, provider, run_date, suffix, pause)


def fetch_missing_days(
    days: DataFrame,
    provider,
    run_date,
    suffix: str = ".JK",
    pause: float = 2.0,
    concurrency: int = 1,
) -> DataFrame:
    """Ask the provider for single days (``ticker``, ``bar_date``), paced per task.

    ``provider(symbol, day)`` returns that day's replies.  One that replays older
    answers can give their ``fetch_id`` and ``fetched_at`` (ISO text), which are kept.
    The rows are those of ``fetch_price_bars``; a failure names the day it was asked for.
    """
    wanted = days.select("ticker", "bar_date").distinct().repartition(concurrency)
    return _provider_replies(wanted, provider, run_date, suffix, pause)
