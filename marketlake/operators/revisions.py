"""How reported facts change: across downloads of one filing, and against later filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import amount, ustrip
from marketlake.operators.filings import FILING_KEY
from marketlake.schemas import AMOUNT


def fact_revision_history(decoded: DataFrame) -> DataFrame:
    """Every value that a filing's facts have had, with the time each was current.

    A filing's versions are its decodable archives in landing order (equal times by
    path).  Consecutive versions with the same value of a fact are one revision; it
    ends when the version after it lands, and is open while it includes the newest.
    A version without the fact ends its revision too.  Open revisions are exactly
    the current facts.

    Versions move to their filing's task once, as nested rows; numbering them and
    following each fact through them reuses that partitioning.
    """
    kept = F.filter("elements", lambda e: e["last_any"])
    facts = F.transform(
        kept,
        lambda e: F.struct(
            F.concat(e["name"], F.lit("_"), e["context"]).alias("fact_key"),
            ustrip(F.coalesce(e["raw_text"], F.lit(""))).alias("value"),
        ),
    )
    in_order = Window.partitionBy(*FILING_KEY).orderBy("modificationTime", "path")
    versions = (
        decoded.where(F.col("status") == "ok")
        .select(*FILING_KEY, "path", "modificationTime", facts.alias("facts"))
        .select(
            *FILING_KEY,
            F.row_number().over(in_order).alias("version"),
            F.col("modificationTime").alias("landed"),
            F.lead("modificationTime").over(in_order).alias("replaced"),
            "facts",
        )
    )
    rows = versions.select(*FILING_KEY, "version", "landed", "replaced", F.inline("facts"))
    by_fact = Window.partitionBy(*FILING_KEY, "fact_key").orderBy("version")
    continues = (F.lag("version").over(by_fact) == F.col("version") - 1) & (
        F.lag("value").over(by_fact) == F.col("value")
    )
    starts = rows.withColumn("starts", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    numbered = starts.withColumn("revision", F.sum("starts").over(by_fact).cast("int"))
    return numbered.groupBy(*FILING_KEY, "fact_key", "revision").agg(
        F.first("value").alias("value"),
        F.min("landed").alias("valid_from"),
        F.max_by("replaced", "version").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
    )


# Fact keys that restate an earlier period, and those that reported it, by what they end in.
COMPARATIVES = {"_PriorEndYearInstant": "_CurrentYearInstant", "_PriorYearDuration": "_CurrentYearDuration"}
COMPARATIVE_KEYS = "(?s).*(?:" + "|".join([*COMPARATIVES, *COMPARATIVES.values()]) + ")"


def comparative_restatements(filings: DataFrame) -> DataFrame:
    """Prior-year figures that differ from what the issuer reported for that period.

    Balances at the prior year's end are compared with the fourth quarter's filing of
    the year before, figures of the prior year's period with its filing for the same
    quarter.  Both figures of an account meet by (ticker, period it is about,
    account), so each filing's facts are read and moved once.
    """
    year = F.when(F.col("tahun").rlike("^[0-9]{4}$"), F.col("tahun").cast("int"))
    known = filings.where(year.isNotNull() & F.col("ticker").isNotNull() & F.col("triwulan").isNotNull())
    rows = known.select(*FILING_KEY, year.alias("year"), F.explode("facts").alias("fact_key", "fact"))
    key = F.col("fact_key")

    def ends_in(suffix: str) -> Column:
        return key.endswith(suffix)

    sides = []
    for prior, current in COMPARATIVES.items():
        year_end = prior == "_PriorEndYearInstant"
        for suffix, restates in ((prior, True), (current, False)):
            about = F.struct(
                (F.col("year") - int(restates)).alias("year"),
                (F.lit("TW4") if year_end else F.col("triwulan")).alias("triwulan"),
                F.lit(current).alias("kind"),
                F.substring(key, F.lit(1), F.length(key) - len(suffix)).alias("account"),
            )
            counts = ends_in(suffix) if restates or not year_end else ends_in(suffix) & (F.col("triwulan") == "TW4")
            sides.append(F.when(counts, F.struct(about.alias("about"), F.lit(restates).alias("restates"))))
    figures = rows.select(
        *FILING_KEY, "fact_key", F.coalesce(*sides).alias("side"), amount(F.col("fact.value")).alias("amount")
    ).where(F.col("side").isNotNull() & F.col("amount").isNotNull())
    same_account = Window.partitionBy("ticker", "side.about.year", "side.about.triwulan", "side.about.kind", "side.about.account")
    original = F.max(F.when(~F.col("side.restates"), F.col("amount"))).over(same_account)
    pairs = figures.withColumn("original_value", original).where(
        F.col("side.restates") & (F.col("original_value") != F.col("amount"))
    )
    difference = (F.col("amount") - F.col("original_value")).cast("double")
    return pairs.select(
        *FILING_KEY,
        "fact_key",
        F.col("original_value").cast(AMOUNT).alias("original_value"),
        F.col("amount").cast(AMOUNT).alias("restated_value"),
        F.when(F.col("original_value") != 0, difference / F.abs("original_value").cast("double")).alias("change"),
    )
