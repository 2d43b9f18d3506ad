"""marketlake: Spark jobs for listed-company filings and daily stock prices.

The package turns landed XBRL filing archives into a long fact table and
nested filing documents, keeps a document store current with keyed upserts,
builds sector reports from configurable formulas, and turns raw market-data
replies into a clean daily bar table with the analytics built on it.

Every operator is a ``DataFrame -> DataFrame`` function; the caller owns the
SparkSession.  ``marketlake.jobs`` wires the operators to a folder of Parquet
tables, one function per named query.
"""

__all__ = ["jobs"]
