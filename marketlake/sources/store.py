"""The filing document store as a Spark source.

Loads keep the store as a table whose writes become visible as a whole
(``sinks.versions``), with one part per collection.  Any other Spark data source
can be read as well (``format`` and ``options``).  The schema is always given,
never inferred: inferring over the facts map would make one field per
distinct fact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import FILING_STORE
from marketlake.sinks.versions import newest_version, read_parts


def read_filing_store(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Stored filing documents, optionally one collection (pruned at the scan).

    For pretty-printed JSON exports pass ``fmt="json"`` and
    ``options={"multiLine": "true"}``.
    """
    if fmt == "parquet" and newest_version(spark, path) is not None:
        return read_parts(spark, path, FILING_STORE, None if collection is None else [collection])
    reader = spark.read.format(fmt).schema(FILING_STORE)
    if options:
        reader = reader.options(**options)
    docs = reader.load(path)
    return docs.where(F.col("collection") == collection) if collection else docs
