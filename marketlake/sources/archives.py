"""Landed filing archives.

The landing folder holds ``<prefix>/<tahun>/TW<q>/<ticker>/<file name>``.
A listing has the columns of Spark's ``binaryFile`` source (path,
modificationTime, length, content), whether it comes from a folder scan or
from a table of landed files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Binary listing of every finished ZIP below a landing folder.

    The glob keeps '.zip' in any case and skips partial downloads such as
    '.crdownload'.  Spark's binaryFile source leaves out zero-byte files, so
    an empty download shows up only as a missing filing.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(folder)
    )


def scan_archives(listing: DataFrame, encoded: bool = False) -> DataFrame:
    """Finished archives with the filing key read from the path.

    Keeps files whose name ends in '.zip' in any case (empty files too) and
    takes tahun, triwulan, ticker and file_name from the last four path
    segments, as written.  All listing columns are kept.  In folders that this
    library wrote, names that a path can't hold are percent-encoded; ``encoded`` reads
    them back.
    """
    parts = F.split(F.col("path"), "/")
    file_name = F.try_element_at(parts, F.lit(-1))
    scanned = (
        listing.withColumn("file_name", file_name)
        .where(F.lower(F.col("file_name")).endswith(".zip"))
        .withColumn("tahun", F.try_element_at(parts, F.lit(-4)))
        .withColumn("triwulan", F.try_element_at(parts, F.lit(-3)))
        .withColumn("ticker", F.try_element_at(parts, F.lit(-2)))
    )
    if encoded:
        plain = F.url_decode(F.replace(F.col("ticker"), F.lit("+"), F.lit("%2B")))
        scanned = scanned.withColumn("ticker", plain)
    return scanned


ARCHIVE_SCAN_COLUMNS = [
    "path",
    "tahun",
    "triwulan",
    "ticker",
    "file_name",
    "modificationTime",
    "length",
]


def period_filter(archives: DataFrame, tahun: str, triwulan: str) -> DataFrame:
    """Archives of one period.

    The path test is redundant with the key test but is a plain string
    predicate on a stored column, so Parquet readers can use it before the
    content column is decoded.
    """
    return archives.where(F.col("path").contains(f"/{tahun}/{triwulan}/")).where(
        (F.col("tahun") == tahun) & (F.col("triwulan") == triwulan)
    )
