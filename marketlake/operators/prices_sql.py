"""Reference SQL (DuckDB dialect) for the price queries.

Each constant states what one query returns over views named after the
input tables (``price_replies``, ``ticker_lines``, ``issuers``).  The test
suite runs them in DuckDB and compares the Spark results row for row; they
are specifications, not the implementation.
"""

# The replies with every double passed through text once: Parquet statistics
# leave NaN out, and DuckDB's planner would otherwise fold NaN tests to false.
REPLIES_CTE = r"""
replies AS (
    SELECT fetch_id, fetched_at, run_date, symbol, bar_date,
           TRY_CAST(open_price::VARCHAR AS DOUBLE) AS open_price,
           TRY_CAST(high_price::VARCHAR AS DOUBLE) AS high_price,
           TRY_CAST(low_price::VARCHAR AS DOUBLE) AS low_price,
           TRY_CAST(close_price::VARCHAR AS DOUBLE) AS close_price,
           TRY_CAST(adj_close::VARCHAR AS DOUBLE) AS adj_close,
           TRY_CAST(volume::VARCHAR AS DOUBLE) AS volume,
           TRY_CAST(dividends::VARCHAR AS DOUBLE) AS dividends,
           TRY_CAST(stock_splits::VARCHAR AS DOUBLE) AS stock_splits
    FROM price_replies
)"""

# Final bars: one row per (ticker, bar_date), the latest fetch winning.
FINAL_BARS_CTE = REPLIES_CTE + r""",
conformed AS (
    SELECT fetch_id, fetched_at, run_date,
           regexp_replace(symbol, '\.JK$', '') AS ticker,
           CASE WHEN regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE END AS bar_date,
           open_price, high_price, low_price, close_price,
           TRY_CAST(trunc(volume) AS BIGINT) AS volume,
           coalesce(dividends, 0.0) AS dividends,
           coalesce(stock_splits, 0.0) AS stock_splits
    FROM replies
    WHERE symbol LIKE '%.JK' AND volume IS NOT NULL AND NOT isnan(volume)
),
once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY fetch_id) AS copy_no FROM conformed
    ) WHERE copy_no = 1
),
bars AS (
    SELECT ticker, bar_date,
           substr(sha256(ticker || ':' || strftime(bar_date, '%Y-%m-%d')), 1, 24) AS _id,
           arg_max(struct_pack(open_price, high_price, low_price, close_price, volume,
                               dividends, stock_splits), (fetched_at, fetch_id)) AS f,
           min(fetched_at) AS first_fetched_at,
           max(fetched_at) AS last_fetched_at,
           count(*)::INT AS n_fetches
    FROM once GROUP BY ticker, bar_date
),
final_bars AS (
    SELECT ticker, bar_date, _id, f.open_price, f.high_price, f.low_price, f.close_price,
           f.volume, f.dividends, f.stock_splits, first_fetched_at, last_fetched_at, n_fetches
    FROM bars
)"""

RETURNS_CTE = FINAL_BARS_CTE + r""",
counted AS (
    SELECT * FROM final_bars
    WHERE close_price IS NOT NULL AND NOT isnan(close_price) AND close_price > 0
),
returns AS (
    SELECT ticker, bar_date, close_price AS close,
           CASE WHEN stock_splits > 0 AND NOT isnan(stock_splits)
                THEN lag(close_price) OVER w / stock_splits
                ELSE lag(close_price) OVER w END AS prev_close
    FROM counted WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
),
daily_returns AS (
    SELECT *, close / prev_close - 1 AS ret FROM returns
)"""

ADJUSTED_CTE = RETURNS_CTE + r""",
factors AS (
    SELECT b.ticker, b.bar_date,
           coalesce(product(s.stock_splits), 1.0) AS adj_factor
    FROM final_bars b
    LEFT JOIN final_bars s
      ON s.ticker = b.ticker AND s.bar_date > b.bar_date
     AND s.stock_splits > 0 AND NOT isnan(s.stock_splits)
    GROUP BY b.ticker, b.bar_date
),
adjusted AS (
    SELECT c.ticker, c.bar_date, c.close_price AS close, f.adj_factor,
           c.close_price / f.adj_factor AS adj_close
    FROM counted c JOIN factors f USING (ticker, bar_date)
)"""

CONFORM_PRICE_BARS = r"""
SELECT fetch_id, fetched_at,
       substr(sha256(ticker || ':' || strftime(bar_date, '%Y-%m-%d')), 1, 24) AS _id,
       bar_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
       ticker, strftime(run_date, '%m_%Y') AS month_label
FROM (WITH """ + FINAL_BARS_CTE + r""" SELECT * FROM conformed)
"""

PRICE_REJECTS = "WITH " + REPLIES_CTE + r"""
SELECT fetch_id, symbol, bar_date, run_date,
       CASE WHEN symbol NOT LIKE '%.JK' THEN 'bad_symbol'
            WHEN NOT regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
            WHEN volume IS NULL OR isnan(volume) THEN 'missing_volume' END AS reason
FROM replies
WHERE symbol NOT LIKE '%.JK'
   OR NOT regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NULL
   OR volume IS NULL OR isnan(volume)
"""

PRICE_HISTORY_BUILD = "WITH " + FINAL_BARS_CTE + " SELECT * FROM final_bars"

PRICE_LOAD_SUMMARY = "WITH " + FINAL_BARS_CTE + r"""
SELECT run_date, ticker, count(*) AS n_bars, max(bar_date) AS last_date,
       sum(count(*)) OVER (PARTITION BY run_date)::BIGINT AS run_total
FROM conformed GROUP BY run_date, ticker
"""

NAMED_TICKERS_CTE = r"""
prices_lines AS (
    SELECT line_no, line FROM ticker_lines WHERE list_name = 'prices'
),
named AS (
    SELECT line_no,
           CASE WHEN starts_with(line, '"')
                THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
                ELSE split_part(line, ',', 1) END AS ticker
    FROM prices_lines
    WHERE line_no > (SELECT min(line_no) FROM prices_lines)
),
named_tickers AS (SELECT line_no, ticker FROM named WHERE ticker IS NOT NULL AND ticker <> '')"""

MISSING_PRICE_TICKERS = "WITH " + REPLIES_CTE + ", " + NAMED_TICKERS_CTE + r""",
runs AS (SELECT DISTINCT run_date FROM replies),
listed AS (SELECT DISTINCT ticker FROM named_tickers),
outcome AS (
    SELECT run_date, symbol,
           count(*) FILTER (WHERE symbol LIKE '%.JK' AND volume IS NOT NULL AND NOT isnan(volume)) AS n_ok,
           count(*) FILTER (WHERE symbol NOT LIKE '%.JK'
                OR NOT regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') IS NULL
                OR volume IS NULL OR isnan(volume)) AS n_rejected
    FROM replies GROUP BY run_date, symbol
)
SELECT r.run_date, l.ticker, coalesce(o.n_rejected, 0) > 0 AS rejected
FROM runs r CROSS JOIN listed l
LEFT JOIN outcome o ON o.run_date = r.run_date AND o.symbol = l.ticker || '.JK'
WHERE coalesce(o.n_ok, 0) = 0
"""

PRICE_INGEST = "WITH " + FINAL_BARS_CTE + ", " + NAMED_TICKERS_CTE + r""",
listed AS (SELECT DISTINCT ticker FROM named_tickers)
SELECT substr(sha256(c.ticker || ':' || strftime(c.bar_date, '%Y-%m-%d')), 1, 24) AS _id,
       c.bar_date, c.open_price, c.high_price, c.low_price, c.close_price, c.volume,
       c.dividends, c.stock_splits, c.ticker, strftime(c.run_date, '%m_%Y') AS month_label
FROM conformed c
WHERE c.run_date = DATE '2025-05-12' AND c.ticker IN (SELECT ticker FROM listed)
"""

DUPLICATE_REPLIES = "WITH " + REPLIES_CTE + r"""
SELECT fetch_id, any_value(symbol) AS symbol, any_value(bar_date) AS bar_date,
       any_value(run_date) AS run_date, count(*)::INT AS n_copies
FROM replies GROUP BY fetch_id HAVING count(*) >= 2
"""

LATE_REPLIES = "WITH " + REPLIES_CTE + r""",
once AS (
    SELECT DISTINCT fetch_id, regexp_replace(symbol, '\.JK$', '') AS ticker,
           try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d')::DATE AS bar_date, run_date
    FROM replies
    WHERE regexp_full_match(substr(bar_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT fetch_id, ticker, bar_date, run_date, (run_date - bar_date)::INT AS lag_days,
       date_trunc('month', run_date) <> date_trunc('month', bar_date) AS month_shift
FROM once WHERE bar_date IS NOT NULL AND run_date > bar_date
"""

INTRADAY_REVISIONS = "WITH " + FINAL_BARS_CTE + r"""
SELECT ticker, bar_date, count(*)::INT AS n_fetches,
       arg_min(struct_pack(close_price, volume), (fetched_at, fetch_id)).close_price AS first_close,
       arg_min(struct_pack(close_price, volume), (fetched_at, fetch_id)).volume AS first_volume,
       arg_max(struct_pack(close_price, volume), (fetched_at, fetch_id)).close_price AS final_close,
       arg_max(struct_pack(close_price, volume), (fetched_at, fetch_id)).volume AS final_volume,
       NOT (arg_min(struct_pack(close_price, volume), (fetched_at, fetch_id))
            IS NOT DISTINCT FROM arg_max(struct_pack(close_price, volume), (fetched_at, fetch_id))) AS changed
FROM once GROUP BY ticker, bar_date HAVING count(*) >= 2
"""

BAR_SANITY_CHECKS = "WITH " + FINAL_BARS_CTE + r""",
flags AS (
    SELECT ticker, bar_date, volume, open_price AS o, high_price AS h, low_price AS l, close_price AS c,
           (o IS NOT NULL AND NOT isnan(o) AND h IS NOT NULL AND NOT isnan(h)
            AND l IS NOT NULL AND NOT isnan(l) AND c IS NOT NULL AND NOT isnan(c)) AS complete
    FROM final_bars
)
SELECT ticker, bar_date, 'missing_price' AS "check" FROM flags WHERE NOT complete
UNION ALL SELECT ticker, bar_date, 'not_positive' FROM flags
    WHERE complete AND (o <= 0 OR h <= 0 OR l <= 0 OR c <= 0)
UNION ALL SELECT ticker, bar_date, 'high_too_low' FROM flags
    WHERE complete AND (h < o OR h < c OR h < l)
UNION ALL SELECT ticker, bar_date, 'low_too_high' FROM flags
    WHERE complete AND (l > o OR l > c OR l > h)
UNION ALL SELECT ticker, bar_date, 'zero_volume' FROM flags WHERE volume = 0
"""

TRADING_DAY_GAPS = "WITH " + FINAL_BARS_CTE + r""",
market AS (SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS idx
           FROM (SELECT DISTINCT bar_date FROM final_bars)),
span AS (SELECT ticker, min(bar_date) AS lo, max(bar_date) AS hi FROM final_bars GROUP BY ticker),
gaps AS (
    SELECT s.ticker, m.bar_date, m.idx FROM span s JOIN market m ON m.bar_date BETWEEN s.lo AND s.hi
    WHERE NOT EXISTS (SELECT 1 FROM final_bars b WHERE b.ticker = s.ticker AND b.bar_date = m.bar_date)
),
runs AS (SELECT *, idx - row_number() OVER (PARTITION BY ticker ORDER BY idx) AS run FROM gaps)
SELECT ticker, bar_date, (count(*) OVER (PARTITION BY ticker, run))::INT AS gap_run FROM runs
"""

LATEST_BAR_PER_TICKER = "WITH " + FINAL_BARS_CTE + r"""
SELECT ticker, max(bar_date) AS bar_date,
       arg_max(close_price, bar_date) AS close_price, arg_max(volume, bar_date) AS volume,
       ((SELECT max(bar_date) FROM final_bars) - max(bar_date))::INT AS days_since
FROM final_bars WHERE close_price IS NOT NULL AND NOT isnan(close_price)
GROUP BY ticker
"""

DAILY_RETURNS = "WITH " + RETURNS_CTE + " SELECT * FROM daily_returns"

SPLIT_ADJUSTED_CLOSES = "WITH " + ADJUSTED_CTE + " SELECT * FROM adjusted"

MOVING_AVERAGES = "WITH " + ADJUSTED_CTE + r"""
SELECT ticker, bar_date, adj_close,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(adj_close) OVER w20 END AS ma20,
       CASE WHEN count(*) OVER w50 = 50 THEN avg(adj_close) OVER w50 END AS ma50
FROM adjusted
WINDOW w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

ROLLING_VOLATILITY = "WITH " + RETURNS_CTE + r"""
SELECT ticker, bar_date,
       CASE WHEN count(*) OVER w = 20 THEN stddev_samp(ret) OVER w * sqrt(252) END AS vol20
FROM daily_returns WHERE ret IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MONTHLY_OHLCV = "WITH " + FINAL_BARS_CTE + r"""
SELECT ticker, date_trunc('month', bar_date)::DATE AS month,
       arg_min(open_price, bar_date) FILTER (WHERE open_price IS NOT NULL AND NOT isnan(open_price)) AS open,
       max(high_price) FILTER (WHERE high_price IS NOT NULL AND NOT isnan(high_price)) AS high,
       min(low_price) FILTER (WHERE low_price IS NOT NULL AND NOT isnan(low_price)) AS low,
       arg_max(close_price, bar_date) FILTER (WHERE close_price IS NOT NULL AND NOT isnan(close_price)) AS close,
       sum(volume)::BIGINT AS volume, count(*)::INT AS n_bars
FROM final_bars GROUP BY ticker, month
"""

VOLUME_SPIKES = "WITH " + FINAL_BARS_CTE + r""",
w AS (
    SELECT ticker, bar_date, volume,
           CASE WHEN count(*) OVER p = 20 THEN avg(volume) OVER p END AS avg20
    FROM final_bars
    WINDOW p AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, bar_date, volume, avg20, volume / avg20 AS ratio
FROM w WHERE avg20 > 0 AND volume >= 5 * avg20
"""

DIVIDEND_YIELD_TTM = "WITH " + FINAL_BARS_CTE + r""",
t AS (
    SELECT d.ticker, d.bar_date, d.dividends AS dividend, d.close_price AS close,
           (SELECT sum(x.dividends) FROM final_bars x
             WHERE x.ticker = d.ticker AND x.bar_date > d.bar_date - INTERVAL 365 DAY
               AND x.bar_date <= d.bar_date) AS ttm_dividends
    FROM final_bars d WHERE d.dividends > 0 AND NOT isnan(d.dividends)
)
SELECT ticker, bar_date, dividend, ttm_dividends, close,
       CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close > 0 THEN ttm_dividends / close END AS yield
FROM t
"""

TOP_MOVERS_DAILY = "WITH " + RETURNS_CTE + r""",
r AS (SELECT * FROM daily_returns WHERE ret IS NOT NULL),
ranked AS (
    SELECT bar_date, 'gainer' AS side, row_number() OVER (PARTITION BY bar_date ORDER BY ret DESC, ticker) AS rank, ticker, ret FROM r
    UNION ALL
    SELECT bar_date, 'loser', row_number() OVER (PARTITION BY bar_date ORDER BY ret ASC, ticker), ticker, ret FROM r
)
SELECT bar_date, side, rank::INT AS rank, ticker, ret FROM ranked WHERE rank <= 5
"""

MAX_DRAWDOWN = "WITH " + ADJUSTED_CTE + r""",
p AS (
    SELECT ticker, bar_date, adj_close,
           max(adj_close) OVER (PARTITION BY ticker ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS peak
    FROM adjusted
),
d AS (
    SELECT ticker, bar_date, 1 - adj_close / peak AS dd,
           min(bar_date) OVER (PARTITION BY ticker, peak) AS peak_date
    FROM p
)
SELECT ticker, max(dd) AS max_drawdown,
       arg_min(peak_date, bar_date) FILTER (WHERE dd = mx) AS peak_date,
       min(bar_date) FILTER (WHERE dd = mx) AS trough_date
FROM (SELECT *, max(dd) OVER (PARTITION BY ticker) AS mx FROM d)
GROUP BY ticker
"""

SECTOR_INDEX_DAILY = "WITH " + RETURNS_CTE + r""",
labelled AS (
    SELECT r.*, coalesce(lower(regexp_replace(i.sector, '^[\s\x1c-\x1f ]+|[\s\x1c-\x1f ]+$', '', 'g')), 'unknown') AS sector
    FROM daily_returns r LEFT JOIN issuers i ON i.ticker = r.ticker
    WHERE r.ret IS NOT NULL
),
daily AS (SELECT sector, bar_date, count(*)::INT AS n_tickers, avg(ret) AS mean_ret FROM labelled GROUP BY sector, bar_date)
SELECT sector, bar_date, n_tickers, mean_ret,
       100 * exp(sum(ln(1 + mean_ret)) OVER (PARTITION BY sector ORDER BY bar_date ROWS UNBOUNDED PRECEDING)) AS level
FROM daily
"""

RETURN_OUTLIERS = "WITH " + RETURNS_CTE + r""",
r AS (SELECT ticker, bar_date, ret FROM daily_returns WHERE ret IS NOT NULL),
m AS (SELECT ticker, count(*) AS n, median(ret) AS m FROM r GROUP BY ticker),
mad AS (SELECT r.ticker, median(abs(r.ret - m.m)) AS mad FROM r JOIN m USING (ticker) GROUP BY r.ticker)
SELECT r.ticker, r.bar_date, r.ret, (r.ret - m.m) / (1.4826 * mad.mad) AS z
FROM r JOIN m USING (ticker) JOIN mad USING (ticker)
WHERE m.n >= 20 AND mad.mad > 0 AND abs((r.ret - m.m) / (1.4826 * mad.mad)) > 6
"""

REPORTING_PERIOD_LABELS = "WITH " + REPLIES_CTE + r""",
runs AS (SELECT DISTINCT run_date FROM replies),
p AS (
    SELECT run_date,
           strftime(run_date - INTERVAL 3 MONTH, '%Y') AS tahun,
           'TW' || quarter(run_date - INTERVAL 3 MONTH) AS triwulan
    FROM runs
)
SELECT run_date, tahun, triwulan,
       'idx_lapkeu' || tahun || triwulan AS raw_collection,
       'Lapkeu' || tahun || triwulan AS standalone_collection,
       'idx_lapkeu_' || tahun || triwulan || '_transformed' AS report_collection,
       strftime(run_date, '%m_%Y') AS month_label
FROM p
"""

QUERIES = {
    "conform_price_bars": CONFORM_PRICE_BARS,
    "price_rejects": PRICE_REJECTS,
    "price_history_build": PRICE_HISTORY_BUILD,
    "price_load_summary": PRICE_LOAD_SUMMARY,
    "price_ingest": PRICE_INGEST,
    "missing_price_tickers": MISSING_PRICE_TICKERS,
    "duplicate_replies": DUPLICATE_REPLIES,
    "late_replies": LATE_REPLIES,
    "intraday_revisions": INTRADAY_REVISIONS,
    "bar_sanity_checks": BAR_SANITY_CHECKS,
    "trading_day_gaps": TRADING_DAY_GAPS,
    "latest_bar_per_ticker": LATEST_BAR_PER_TICKER,
    "daily_returns": DAILY_RETURNS,
    "split_adjusted_closes": SPLIT_ADJUSTED_CLOSES,
    "moving_averages": MOVING_AVERAGES,
    "rolling_volatility": ROLLING_VOLATILITY,
    "monthly_ohlcv": MONTHLY_OHLCV,
    "volume_spikes": VOLUME_SPIKES,
    "dividend_yield_ttm": DIVIDEND_YIELD_TTM,
    "top_movers_daily": TOP_MOVERS_DAILY,
    "max_drawdown": MAX_DRAWDOWN,
    "sector_index_daily": SECTOR_INDEX_DAILY,
    "return_outliers": RETURN_OUTLIERS,
    "reporting_period_labels": REPORTING_PERIOD_LABELS,
}
