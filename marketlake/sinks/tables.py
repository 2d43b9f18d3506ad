"""Table writers.

Upserts use dynamic partition overwrite: only the partitions present in the
written rows are replaced, every other partition stays as it was, and an
empty input replaces nothing.  Parquet has no transactions, so callers land
the rows to write first and write from that landed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet", **options
) -> None:
    """Overwrite a whole table of any format that Spark writes; ``options`` go to its writer."""
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Replace only the partitions that the rows touch; leave the others alone."""
    (
        df.write.mode("overwrite")
        .format(fmt)
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(*partition_by)
        .save(path)
    )


def append_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Append rows, without deduplication, into partitions of a table."""
    df.write.mode("append").format(fmt).options(**options).partitionBy(*partition_by).save(path)


def land(df: DataFrame, path: str, partition_by: list[str] | None = None, **options) -> DataFrame:
    """Write a result once and return a frame that reads the written copy.

    Later actions (counts, second writes, the caller's collect) then read
    files instead of recomputing, and side effects such as processing stamps
    are fixed once.  ``options`` go to the writer.
    """
    write_table(df, path, partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reaches."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read a table, or an empty frame when the folder is missing."""
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
