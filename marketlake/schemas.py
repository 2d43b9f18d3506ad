"""Explicit schemas of the input tables and of the stored documents.

Reading with a fixed schema keeps scans cheap (no inference) and makes a
ticker such as ``TRUE`` stay a string.
"""

from pyspark.sql import types as T

FACT = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)
FACTS_MAP = T.MapType(T.StringType(), FACT)
FILE_INFO = T.StructType(
    [
        T.StructField("instance_filename", T.StringType()),
        T.StructField("taxonomy_filename", T.StringType()),
        T.StructField("file_size", T.LongType()),
    ]
)
PROCESSED_DATE = T.StructType([T.StructField("$date", T.StringType())])

ISSUERS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("issuer_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

TICKER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The columns of Spark's binaryFile source: a folder listing with contents.
ARCHIVE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FILING_STORE = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("tahun", T.StringType()),
        T.StructField("triwulan", T.StringType()),
        T.StructField("file_info", FILE_INFO),
        T.StructField("facts", FACTS_MAP),
        T.StructField("processed_date", PROCESSED_DATE),
    ]
)

PRICE_REPLIES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

# Final bars: one per ticker and trading day, with the fetches behind it.
BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("_id", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("first_fetched_at", T.TimestampType()),
        T.StructField("last_fetched_at", T.TimestampType()),
        T.StructField("n_fetches", T.IntegerType()),
    ]
)

TABLES = {
    "issuers": ISSUERS,
    "ticker_lines": TICKER_LINES,
    "filing_archives": ARCHIVE_LISTING,
    "filing_store": FILING_STORE,
    "price_replies": PRICE_REPLIES,
}

# Exact amounts: whole rupiah and two-decimal per-share figures fit with room.
AMOUNT = T.DecimalType(38, 6)
