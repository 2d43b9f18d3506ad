"""The quarterly sector report: select, compute, stage, publish.

The period's documents are read from its store collection, the latest
document per ticker is taken, and the report rows are staged to a folder
of their own.  Publishing replaces only that period's partition of the
report table, sorted by issuer; a missing or empty staging folder leaves the
published report as it was, and a period without documents skips the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.periods import period_of
from marketlake.operators import report as ops
from marketlake.operators.store import latest_documents
from marketlake.schemas import AMOUNT
from marketlake.sinks.tables import read_or_empty, replace_partitions, write_table

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("emiten", T.StringType()),
        T.StructField("sector", T.StringType()),
        *[T.StructField(name, AMOUNT) for name in ops.REPORT_METRICS],
        T.StructField("tahun", T.StringType()),
        T.StructField("triwulan", T.StringType()),
    ]
)
REPORT_COLUMNS = ["emiten", "tahun", "triwulan", "sector", *ops.REPORT_METRICS]


def report_rows(store: DataFrame, issuers: DataFrame, tahun: str, triwulan: str) -> DataFrame:
    """Report rows of one period: latest document per ticker of its collection."""
    docs = store.where(F.col("collection") == f"idx_lapkeu{tahun}{triwulan}")
    latest = latest_documents(docs, key=("ticker",)).select(
        "ticker", F.lit(tahun).alias("tahun"), F.lit(triwulan).alias("triwulan"), "facts"
    )
    return ops.sector_metrics(ops.with_sector(latest, issuers))


def publish(staged: DataFrame, report_path: str, fmt: str = "parquet", **options) -> bool:
    """Replace the staged periods in the report table; False when nothing was staged."""
    if staged.isEmpty():
        return False
    ordered = staged.select(*[f.name for f in REPORT_SCHEMA.fields]).orderBy("emiten", "tahun", "triwulan")
    replace_partitions(ordered, report_path, ["tahun", "triwulan"], fmt, **options)
    return True


def stage_and_publish(rows: DataFrame, stage_path: str, report_path: str, fmt: str = "parquet", **options) -> None:
    """Stage report rows in a folder of their own, then publish what was staged."""
    write_table(rows, stage_path)
    publish(read_or_empty(rows.sparkSession, stage_path, REPORT_SCHEMA), report_path, fmt, **options)


def published_period(spark, report_path: str, tahun: str, triwulan: str, fmt: str = "parquet", **options) -> DataFrame:
    """The published rows of one period, by issuer."""
    published = read_or_empty(spark, report_path, REPORT_SCHEMA, fmt, **options)
    return (
        published.where((F.col("tahun") == tahun) & (F.col("triwulan") == triwulan))
        .select(*REPORT_COLUMNS)
        .orderBy("emiten")
    )


def report_build(
    store: DataFrame, issuers: DataFrame, as_of: str, staging_root: str, report_path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Build, stage and publish the report of the run's period; return its rows.

    ``fmt`` and ``options`` choose the data source that the report is published to.
    """
    spark = store.sparkSession
    tahun, triwulan = period_of(as_of)
    period_docs = store.where(F.col("collection") == f"idx_lapkeu{tahun}{triwulan}")
    if not period_docs.isEmpty():
        rows = report_rows(store, issuers, tahun, triwulan)
        stage_and_publish(rows, f"{staging_root}/{tahun}{triwulan}", report_path, fmt, **options)
    return published_period(spark, report_path, tahun, triwulan, fmt, **options)


def all_period_rows(store: DataFrame, issuers: DataFrame) -> DataFrame:
    """Report rows of every period in one pass.

    Each scheduled collection 'idx_lapkeu<tahun>TW<q>' is one period; within
    it the latest document per ticker counts.
    """
    period = F.regexp_extract(F.col("collection"), r"^idx_lapkeu([0-9]{4})(TW[1-4])$", 0)
    docs = store.where(period != "").select(
        "_id",
        "collection",
        "ticker",
        F.substring(period, 11, 4).alias("tahun"),
        F.substring(period, 15, 3).alias("triwulan"),
        "file_info",
        "facts",
        "processed_date",
    )
    latest = latest_documents(docs, key=("collection", "ticker")).select("ticker", "tahun", "triwulan", "facts")
    return ops.sector_metrics(ops.with_sector(latest, issuers))


def report_backfill(store: DataFrame, issuers: DataFrame, staging_root: str, report_path: str) -> DataFrame:
    """Rebuild and publish the report of every period found in the store."""
    spark = store.sparkSession
    stage_path = f"{staging_root}/all-periods"
    write_table(all_period_rows(store, issuers), stage_path)
    publish(read_or_empty(spark, stage_path, REPORT_SCHEMA), report_path)
    return read_or_empty(spark, report_path, REPORT_SCHEMA).select(*REPORT_COLUMNS).orderBy("emiten", "tahun", "triwulan")
