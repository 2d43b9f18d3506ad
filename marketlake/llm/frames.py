"""Small helpers that the operators share: landing tables and spare column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.sinks.tables import land
from marketlake.work import run_dir


def landed(df: DataFrame, label: str, **options) -> DataFrame:
    """Write a frame once below the shared checkpoint folder and read it from there.

    Several later steps then read files instead of computing the frame again,
    and the files outlive any executor.  ``options`` go to the writer.
    """
    return land(df, run_dir(df.sparkSession, label), **options)


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` is called so."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
