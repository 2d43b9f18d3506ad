"""Stable row ids (24 lower-case hex digits, the width of the store's ids)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_id(*parts: Column) -> Column:
    """First 24 hex digits of SHA-256 over the parts joined with ':'."""
    return F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 24)


def bar_id(ticker: Column, bar_date: Column, stable: bool = True) -> Column:
    """Id of a daily bar: hash of 'TICKER:YYYY-MM-DD', the same on every rerun.

    With ``stable=False`` the id is random (24 hex digits of a UUID), for
    stores that expect a fresh id per appended row; reruns then cannot be
    told apart from new rows.
    """
    if not stable:
        return F.substring(F.regexp_replace(F.expr("uuid()"), "-", ""), 1, 24)
    return F.substring(
        F.sha2(F.concat(ticker, F.lit(":"), F.date_format(bar_date, "yyyy-MM-dd")), 256), 1, 24
    )
