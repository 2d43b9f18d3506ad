"""Ticker lists.

Two readers exist because the two flows read their lists differently:

* the price flow reads a CSV with a header, finds the ``emiten`` column by
  name and keeps every non-empty code exactly as written;
* the filing flow reads by position: it skips the first line whatever it
  holds (a byte-order mark plays no part), takes the first field, strips
  white space and drops empty codes.

The lines come either from a ``ticker_lines`` table (one row per line of a
list file) or straight from CSV files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import ustrip


def first_csv_field(line: Column) -> Column:
    """First field of a CSV record: text before the first comma, quotes removed.

    A field wrapped in double quotes loses the quotes and keeps what is inside,
    with doubled quotes read as one.
    """
    quoted = F.regexp_extract(line, r'^"((?:[^"]|"")*)"', 1)
    plain = F.substring_index(line, ",", 1)
    return F.when(line.startswith('"'), F.regexp_replace(quoted, '""', '"')).otherwise(plain)


def _body_lines(lines: DataFrame, list_name: str) -> DataFrame:
    """Lines of one list without its first line (the smallest line_no)."""
    one = lines.where(F.col("list_name") == list_name).select("line_no", "line")
    first = one.select(F.min("line_no")).scalar()
    return one.where(F.col("line_no") > first)


def csv_field(line: Column, position: Column) -> Column:
    """The CSV field at a 1-based position; quoted fields may hold commas and doubled quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return first_csv_field(F.try_element_at(fields, position))


def named_tickers(lines: DataFrame, list_name: str = "prices", column: str = "emiten") -> DataFrame:
    """Price-flow list: the ``emiten`` field of every record after the header, as written.

    The header line (the smallest line_no) names the columns; a list without
    the column fails the job.  Lines whose field is empty are dropped; an
    all-space field is kept.  Duplicates are kept.  Columns: line_no, ticker.
    """
    one = lines.where(F.col("list_name") == list_name).select("line_no", "line")
    names = F.transform(
        F.split(F.col("line"), ","), lambda f: F.lower(ustrip(F.regexp_replace(f, "^\ufeff", "")))
    )
    position = (
        one.where(F.col("line_no") == one.select(F.min("line_no")).scalar())
        .select(F.array_position(names, column).cast("int"))
        .scalar()
    )
    found = F.when(position > 0, position).otherwise(
        F.raise_error(F.lit(f"ticker list '{list_name}' has no column '{column}'")).cast("int")
    )
    body = _body_lines(lines, list_name).withColumn("field", found)
    return body.select("line_no", csv_field(F.col("line"), F.col("field")).alias("ticker")).where(
        F.col("ticker").isNotNull() & (F.col("ticker") != "")
    )


def positional_tickers(lines: DataFrame, list_name: str = "filings", skip_first: bool = True) -> DataFrame:
    """Filing-flow list: first field after the first line, stripped; empty dropped.

    Case and duplicates are kept.  With ``skip_first=False`` (the standalone
    loader's list, which has no header) the first line is a code too.
    Columns: line_no, ticker.
    """
    if skip_first:
        body = _body_lines(lines, list_name)
    else:
        body = lines.where(F.col("list_name") == list_name).select("line_no", "line")
    return (
        body.select("line_no", ustrip(first_csv_field(F.col("line"))).alias("ticker"))
        .where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
    )


def distinct_tickers(tickers: DataFrame) -> DataFrame:
    """Each code once."""
    return tickers.select("ticker").distinct()


def csv_lines(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read a ticker CSV file as (list_name, line_no, line) rows.

    The text source keeps every line raw, so blank lines, BOMs and second
    columns reach the readers above untouched.  Line numbers follow the file
    order within each split.
    """
    raw = spark.read.text(path).select(F.col("value").alias("line"))
    numbered = raw.withColumn("line_no", F.monotonically_increasing_id())
    return numbered.select(F.lit(list_name).alias("list_name"), "line_no", "line")

