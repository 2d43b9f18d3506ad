"""Reporting periods, routing labels and time bucketing."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def reporting_period(run_date: Column) -> tuple[Column, Column]:
    """Last completed quarter of a run date, as (tahun, triwulan).

    January to March report the fourth quarter of the year before, April to
    June 'TW1', July to September 'TW2' and October to December 'TW3': the
    quarter of the date three months earlier.
    """
    shifted = F.add_months(run_date, -3)
    tahun = F.format_string("%04d", F.year(shifted))
    triwulan = F.concat(F.lit("TW"), F.quarter(shifted).cast("string"))
    return tahun, triwulan


def period_labels(run_date: Column) -> list[Column]:
    """Period and routing labels of a run date, as named columns."""
    tahun, triwulan = reporting_period(run_date)
    return [
        tahun.alias("tahun"),
        triwulan.alias("triwulan"),
        F.concat(F.lit("idx_lapkeu"), tahun, triwulan).alias("raw_collection"),
        F.concat(F.lit("Lapkeu"), tahun, triwulan).alias("standalone_collection"),
        F.concat(F.lit("idx_lapkeu_"), tahun, triwulan, F.lit("_transformed")).alias(
            "report_collection"
        ),
        month_label(run_date).alias("month_label"),
    ]


def month_label(d: Column) -> Column:
    """Month routing label 'MM_yyyy' of a date."""
    return F.date_format(d, "MM_yyyy")


def quarter_number(triwulan: Column) -> Column:
    """1 to 4 for 'TW1' to 'TW4', else null."""
    return F.when(triwulan.rlike("^TW[1-4]$"), F.substring(triwulan, 3, 1).cast("int"))


def quarter_end(tahun: Column, triwulan: Column) -> Column:
    """Last day of the quarter named by (tahun, triwulan); null when malformed."""
    q = quarter_number(triwulan)
    first_of_last_month = F.try_to_date(
        F.concat(tahun, F.lit("-"), F.lpad((q * 3).cast("string"), 2, "0"), F.lit("-01")),
        "yyyy-MM-dd",
    )
    return F.when(tahun.rlike("^[0-9]{4}$") & q.isNotNull(), F.last_day(first_of_last_month))


def quarter_end_of_date(d: Column) -> Column:
    """Last day of the calendar quarter that contains a date."""
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def period_of(as_of: "date | str") -> tuple[str, str]:
    """(tahun, triwulan) of one run date, for choosing a job's period up front."""
    d = as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))
    month, year = d.month - 3, d.year
    if month <= 0:
        month, year = month + 12, year - 1
    return f"{year:04d}", f"TW{(month - 1) // 3 + 1}"
