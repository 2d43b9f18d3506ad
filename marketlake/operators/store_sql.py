"""Reference SQL (DuckDB dialect) for the store, ticker-list and report queries.

Each constant states what one query returns over views named after the input
tables; the test suite compares the Spark results with them row for row.
"""

# Python's str.strip: Unicode white space plus U+001C..U+001F at both ends.
_SPACE = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
STRIP = "regexp_replace(@X, '^" + _SPACE + "+|" + _SPACE + "+$', '', 'g')"


def strip(x: str) -> str:
    return STRIP.replace("@X", x)


STORE_FACTS = r"""
SELECT _id, collection, ticker, tahun, triwulan, e.key AS fact_key,
       e.value.name AS name, e.value.context AS context, e.value.value AS value
FROM (SELECT *, unnest(map_entries(facts)) AS e FROM filing_store WHERE facts IS NOT NULL)
"""

STORE_COLLECTION_COUNTS = r"""
SELECT collection,
       CASE WHEN starts_with(collection, 'idx_lapkeu') THEN 'scheduled'
            WHEN starts_with(collection, 'Lapkeu') THEN 'standalone' ELSE 'other' END AS loader,
       nullif(regexp_extract(collection, '([0-9]{4})(TW[0-9])$', 1), '') AS tahun,
       nullif(regexp_extract(collection, '([0-9]{4})(TW[0-9])$', 2), '') AS triwulan,
       count(*) AS n_docs, count(DISTINCT ticker) AS n_tickers,
       sum(coalesce(cardinality(facts), 0))::BIGINT AS n_facts,
       count(*) FILTER (WHERE coalesce(cardinality(facts), 0) = 0) AS n_empty
FROM filing_store GROUP BY collection
"""

STORE_DUPLICATE_FILINGS = r"""
WITH docs AS (
    SELECT ticker, tahun, triwulan, _id, collection,
           try_strptime(processed_date."$date", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS t,
           coalesce((
               SELECT list_sort(list(struct_pack(k := e.key, v := """ + strip("e.value.value") + r""")))
               FROM (SELECT unnest(map_entries(facts)) AS e)
               WHERE """ + strip("e.value.value") + r""" <> ''
           ), []) AS canon
    FROM filing_store
)
SELECT ticker, tahun, triwulan, count(*)::INT AS n_docs, count(DISTINCT collection)::INT AS n_collections,
       arg_max(_id, (t IS NOT NULL, t, _id)) AS latest_id,
       count(DISTINCT canon) = 1 AS same_facts
FROM docs GROUP BY ticker, tahun, triwulan HAVING count(*) >= 2
"""

LIST_CTE = r"""
lines AS (SELECT list_name, line_no, line FROM ticker_lines),
firsts AS (SELECT list_name, min(line_no) AS first_no FROM lines GROUP BY list_name),
body AS (
    SELECT l.list_name, l.line_no,
           CASE WHEN starts_with(l.line, '"')
                THEN replace(regexp_extract(l.line, '^"((?:[^"]|"")*)"', 1), '""', '"')
                ELSE split_part(l.line, ',', 1) END AS field
    FROM lines l JOIN firsts f ON f.list_name = l.list_name AND l.line_no > f.first_no
),
named_list AS (
    SELECT line_no, field AS ticker FROM body
    WHERE list_name = 'prices' AND field IS NOT NULL AND field <> ''
),
positional_list AS (
    SELECT line_no, """ + strip("field") + r""" AS ticker FROM body
    WHERE list_name = 'filings' AND """ + strip("field") + r""" <> ''
)"""

TICKER_LIST_NAMED = "WITH " + LIST_CTE + " SELECT line_no, ticker FROM named_list"

TICKER_LIST_POSITIONAL = "WITH " + LIST_CTE + " SELECT line_no, ticker FROM positional_list"

TICKER_LIST_RECONCILIATION = "WITH " + LIST_CTE + r""",
listed AS (
    SELECT DISTINCT 'prices' AS list_name, ticker FROM named_list
    UNION SELECT DISTINCT 'filings', ticker FROM positional_list
),
register AS (
    SELECT l.list_name, i.ticker, i.delisted_on IS NOT NULL AS delisted
    FROM issuers i, (VALUES ('prices'), ('filings')) l(list_name)
),
j AS (
    SELECT coalesce(a.list_name, r.list_name) AS list_name, coalesce(a.ticker, r.ticker) AS ticker,
           a.ticker IS NOT NULL AS in_list, r.ticker IS NOT NULL AS is_issuer,
           coalesce(r.delisted, false) AS delisted
    FROM listed a FULL JOIN register r ON a.list_name = r.list_name AND a.ticker = r.ticker
)
SELECT *, CASE WHEN in_list AND NOT is_issuer THEN 'unknown_code'
               WHEN in_list AND delisted THEN 'delisted'
               WHEN NOT in_list AND is_issuer AND NOT delisted THEN 'missing' END AS problem
FROM j WHERE (in_list AND NOT is_issuer) OR (in_list AND delisted) OR (NOT in_list AND is_issuer AND NOT delisted)
"""

ARCHIVE_SCAN_CTE = r"""
scan AS (
    SELECT path, string_split(path, '/') AS parts, modificationTime, length FROM filing_archives
),
archive_scan AS (
    SELECT path, parts[-4] AS tahun, parts[-3] AS triwulan, parts[-2] AS ticker, parts[-1] AS file_name,
           modificationTime, length
    FROM scan WHERE lower(parts[-1]) LIKE '%.zip'
)"""

ARCHIVE_SCAN = "WITH " + ARCHIVE_SCAN_CTE + " SELECT * FROM archive_scan"

LATEST_ARCHIVE = "WITH " + ARCHIVE_SCAN_CTE + r"""
SELECT ticker, tahun, triwulan, arg_max(path, (modificationTime, path)) AS path,
       max(modificationTime) AS modificationTime, count(*)::INT AS n_archives
FROM archive_scan GROUP BY ticker, tahun, triwulan
"""

# Amount of a fact: its stripped value when that is a plain decimal number.
def amount(key: str) -> str:
    v = strip(f"facts['{key}'].value")
    return f"(CASE WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({v} AS DECIMAL(38,6)) END)"


def null_sum(*keys: str) -> str:
    parts = [amount(k) for k in keys]
    return f"(CASE WHEN coalesce({', '.join(parts)}) IS NOT NULL THEN {' + '.join(f'coalesce({p}, 0)' for p in parts)} END)"


def report_sql(where: str, period_tahun: str, period_triwulan: str, per: str) -> str:
    """Sector report rows of the documents matching ``where``, latest per ``per`` key."""
    return r"""
WITH docs AS (
    SELECT *, try_strptime(processed_date."$date", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS t
    FROM filing_store WHERE """ + where + r"""
),
latest AS (SELECT """ + per + r""", arg_max(facts, (t IS NOT NULL, t, _id)) AS facts FROM docs GROUP BY """ + per + r"""),
labelled AS (
    SELECT l.*,
           CASE WHEN lower(""" + strip("i.sector") + r""") IN ('banks', 'financing', 'investment', 'insurance')
                THEN lower(""" + strip("i.sector") + r""") ELSE 'non_special' END AS sector
    FROM latest l LEFT JOIN issuers i ON i.ticker = l.ticker
)
SELECT ticker AS emiten, """ + period_tahun + r""" AS tahun, """ + period_triwulan + r""" AS triwulan, sector,
       """ + amount("Assets_CurrentYearInstant") + r""" AS total_assets,
       """ + amount("Liabilities_CurrentYearInstant") + r""" AS total_liabilities,
       """ + amount("Equity_CurrentYearInstant") + r""" AS total_equity,
       """ + amount("ProfitLoss_CurrentYearDuration") + r""" AS net_profit,
       """ + null_sum("ShortTermBankLoans_CurrentYearInstant", "LongTermBankLoans_CurrentYearInstant") + r""" AS bank_loans,
       CASE sector
            WHEN 'banks' THEN """ + amount("InterestIncome_CurrentYearDuration") + r"""
            WHEN 'financing' THEN """ + null_sum("ConsumerFinancingIncome_CurrentYearDuration", "LeaseIncome_CurrentYearDuration") + r"""
            WHEN 'investment' THEN """ + null_sum("BrokerageFees_CurrentYearDuration", "UnderwritingFees_CurrentYearDuration") + r"""
            WHEN 'insurance' THEN """ + amount("InsurancePremiumsWritten_CurrentYearDuration") + r"""
            ELSE """ + amount("Revenue_CurrentYearDuration") + r""" END AS core_income
FROM labelled
"""


# The report of the 2025 TW1 period: its collection, latest document per ticker.
REPORT_BUILD = report_sql("collection = 'idx_lapkeu2025TW1'", "'2025'", "'TW1'", "ticker")

# The reports of every period: each scheduled collection, latest document per ticker.
REPORT_BACKFILL = report_sql(
    "regexp_full_match(collection, 'idx_lapkeu[0-9]{4}TW[1-4]')",
    "substr(collection, 11, 4)",
    "substr(collection, 15, 3)",
    "collection, ticker",
)

QUERIES = {
    "store_facts": STORE_FACTS,
    "store_collection_counts": STORE_COLLECTION_COUNTS,
    "store_duplicate_filings": STORE_DUPLICATE_FILINGS,
    "ticker_list_named": TICKER_LIST_NAMED,
    "ticker_list_positional": TICKER_LIST_POSITIONAL,
    "ticker_list_reconciliation": TICKER_LIST_RECONCILIATION,
    "archive_scan": ARCHIVE_SCAN,
    "latest_archive": LATEST_ARCHIVE,
    "report_build": REPORT_BUILD,
    "report_backfill": REPORT_BACKFILL,
}
