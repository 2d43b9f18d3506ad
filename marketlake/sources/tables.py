"""Read the landed input tables with fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
