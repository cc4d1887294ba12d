"""Reference SQL (DuckDB dialect) stating what each deterministic report returns.

These are independent, set-based restatements of the report definitions,
used by the test suite to check the Spark plans over the same tables
(registered as views named after the tables). Parameterised reports use the
same data-derived defaults as :mod:`tickwork.plans.reports`.

Each ``*_SQL`` constant is a complete query; shared layers are CTE blocks
that are prefixed with ``WITH``.
"""

import re

# Current rows of the landing zone, resolved bars, their reasons, clean bars
# and quarantine.
BARS_CTES = """
stamped AS (
  SELECT *, TRY_CAST(ingested_at AS TIMESTAMP) AS ingested_ts FROM raw_bars
),
current_rows AS (
  SELECT * FROM stamped
  QUALIFY ingested_ts = max(ingested_ts) OVER (PARTITION BY landing_date, symbol)
),
kept AS (
  SELECT * FROM current_rows
  QUALIFY date IS NULL OR landing_date = max(landing_date) OVER (PARTITION BY symbol, date)
),
resolved AS (
  SELECT DISTINCT symbol, date AS trade_date, landing_date,
         CASE WHEN NOT isnan(open) THEN open END AS open,
         CASE WHEN NOT isnan(high) THEN high END AS high,
         CASE WHEN NOT isnan(low) THEN low END AS low,
         CASE WHEN NOT isnan(close) THEN close END AS close,
         CAST(trunc(CASE WHEN NOT isnan(volume) THEN volume END) AS BIGINT) AS volume,
         ingested_at, ingested_ts
  FROM kept
),
versioned AS (
  SELECT *, CASE WHEN trade_date IS NULL THEN 1
                 ELSE count(*) OVER (PARTITION BY symbol, trade_date) END AS versions
  FROM resolved
),
classified AS (
  SELECT *, list_filter([
      CASE WHEN trade_date IS NULL THEN 'null_date' END,
      CASE WHEN versions > 1 THEN 'duplicate_key' END,
      CASE WHEN close IS NULL THEN 'null_close' END,
      CASE WHEN volume IS NULL THEN 'null_volume' END,
      CASE WHEN high IS NULL OR low IS NULL THEN 'null_range' END,
      CASE WHEN high < low THEN 'inverted_range' END,
      CASE WHEN close <= 0 THEN 'non_positive_close' END], lambda x: x IS NOT NULL) AS reasons
  FROM versioned
),
clean_bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume, landing_date,
         ingested_ts AS ingested_at
  FROM classified WHERE len(reasons) = 0
),
quarantine AS (
  SELECT symbol, trade_date, landing_date, open, high, low, close, volume, ingested_at,
         reasons
  FROM classified WHERE len(reasons) > 0
)"""


def _features_cte(name: str, max_gap_days: int | None) -> str:
    prev = ("lag(close) OVER w" if max_gap_days is None else
            f"CASE WHEN date_diff('day', lag(trade_date) OVER w, trade_date) <= {max_gap_days}"
            " THEN lag(close) OVER w END")
    return f"""
{name} AS (
  SELECT symbol, trade_date, open, high, low, close, volume, prev_close,
         CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return,
         (high + low + close) / 3 AS vwap,
         close * CAST(volume AS DOUBLE) AS dollar_volume,
         CASE WHEN open <> 0 THEN (high - low) / open * 100 END AS intraday_range_pct,
         CASE WHEN prev_close <> 0 THEN (open - prev_close) / prev_close * 100 END AS gap_pct,
         close >= open AS is_green,
         ingested_at
  FROM (SELECT *, {prev} AS prev_close FROM clean_bars
        WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
)"""


FEATURES_CTES = BARS_CTES + "," + _features_cte("features", 1)

STAGED_CTES = FEATURES_CTES + """,
staged AS (
  SELECT symbol, trade_date, open AS open_price, high AS high_price, low AS low_price,
         close AS close_price, volume, prev_close, daily_return, vwap, dollar_volume,
         intraday_range_pct, gap_pct, is_green, ingested_at
  FROM features
  WHERE close > 0 AND volume > 0 AND high >= low AND trade_date IS NOT NULL
)"""

MART_CTES = STAGED_CTES + """,
mart_windows AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
         daily_return, vwap, dollar_volume, intraday_range_pct, gap_pct, is_green,
         avg(daily_return) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS return_5d_avg,
         avg(daily_return) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS return_20d_avg,
         stddev_samp(daily_return) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS vol_10d,
         stddev_samp(daily_return) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20d,
         avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_volume_20d,
         avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS prior_volume,
         lag(close_price, 5) OVER w AS close_5,
         lag(close_price, 20) OVER w AS close_20,
         max(close_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS high_close
  FROM staged
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
mart AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
         daily_return, vwap, dollar_volume, intraday_range_pct, gap_pct, is_green,
         return_5d_avg, return_20d_avg, vol_10d, vol_20d, avg_volume_20d,
         CASE WHEN prior_volume <> 0 THEN CAST(volume AS DOUBLE) / prior_volume END
           AS volume_ratio_20d,
         CASE WHEN close_5 <> 0 THEN (close_price - close_5) / close_5 * 100 END AS roc_5d,
         CASE WHEN close_20 <> 0 THEN (close_price - close_20) / close_20 * 100 END AS roc_20d,
         CASE WHEN high_close <> 0 THEN (close_price - high_close) / high_close * 100 END
           AS drawdown_from_20d_high,
         CASE WHEN vol_20d > 0
              THEN (return_20d_avg - CAST(0.05 AS DOUBLE) / 252) / vol_20d * sqrt(252) END
           AS sharpe_20d,
         CASE WHEN vol_20d * sqrt(252) > 0.35 THEN 'high_vol'
              WHEN vol_20d * sqrt(252) > 0.18 THEN 'medium_vol' ELSE 'low_vol' END
           AS vol_regime,
         CASE WHEN (close_price - close_20) / nullif(close_20, 0) * 100 > 5 THEN 'uptrend'
              WHEN (close_price - close_20) / nullif(close_20, 0) * 100 < -5 THEN 'downtrend'
              ELSE 'sideways' END AS trend_label
  FROM mart_windows
)"""

SECTOR_CTES = MART_CTES + """,
enriched AS (
  SELECT s.symbol, s.trade_date, s.daily_return, s.dollar_volume, s.close_price, s.volume,
         m.sector, m.market_cap_bucket
  FROM staged s LEFT JOIN symbol_meta m ON s.symbol = m.symbol
),
sector_daily AS (
  SELECT trade_date, sector,
         count(DISTINCT symbol) AS num_stocks,
         avg(daily_return) AS sector_return,
         stddev_samp(daily_return) AS sector_vol,
         sum(dollar_volume) AS sector_dollar_volume,
         CAST(count(*) FILTER (WHERE daily_return > 0) AS BIGINT) AS gainers,
         CAST(count(*) FILTER (WHERE daily_return < 0) AS BIGINT) AS losers,
         max(daily_return) AS best_stock_return,
         min(daily_return) AS worst_stock_return
  FROM enriched GROUP BY trade_date, sector
),
sector_perf AS (
  SELECT trade_date, sector, num_stocks, sector_return, sector_vol, sector_dollar_volume,
         gainers, losers, best_stock_return, worst_stock_return,
         avg(sector_return) OVER (PARTITION BY sector ORDER BY trade_date
                                  ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
           AS sector_return_5d_avg,
         round(gainers / num_stocks * 100, 1) AS breadth_pct,
         CAST(rank() OVER (PARTITION BY trade_date ORDER BY sector_return DESC NULLS LAST)
              AS BIGINT) AS daily_rank
  FROM sector_daily
)"""

# Run dates (Monday-Friday) between the least and greatest landing dates,
# and the symbols expected on each from the list versions in force.
EXPECTED_CTES = """
bounds AS (SELECT min(landing_date) AS lo, max(landing_date) AS hi FROM raw_bars),
run_dates AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS t(d)
  WHERE isodow(d) <= 5
),
members AS (
  SELECT list_id, list_name, valid_from, unnest(names) AS symbol
  FROM (SELECT *, list_filter(list_transform(string_split(symbols, ','), lambda x: trim(x)),
                              lambda x: x <> '') AS names FROM universe_lists)
),
in_force AS (
  SELECT d.run_date, l.list_name, max(l.valid_from) AS valid_from
  FROM run_dates d JOIN universe_lists l ON l.valid_from <= d.run_date
  GROUP BY d.run_date, l.list_name
),
expected AS (
  SELECT DISTINCT f.run_date, m.symbol
  FROM in_force f JOIN members m ON m.list_name = f.list_name AND m.valid_from = f.valid_from
),
landed AS (SELECT DISTINCT landing_date AS run_date, symbol FROM raw_bars),
coverage AS (
  SELECT coalesce(e.run_date, l.run_date) AS run_date, coalesce(e.symbol, l.symbol) AS symbol,
         e.symbol IS NOT NULL AS expected, l.symbol IS NOT NULL AS landed
  FROM expected e FULL JOIN
       (SELECT * FROM landed WHERE run_date IN (SELECT run_date FROM run_dates)) l
       ON e.run_date = l.run_date AND e.symbol = l.symbol
),
file_counts AS (
  SELECT landing_date, symbol, count(*) AS n_rows,
         sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT
             + (close IS NULL)::INT + (volume IS NULL)::INT) AS null_ohlcv,
         count(*) FILTER (WHERE high < low) AS inverted_range,
         count(*) FILTER (WHERE close <= 0) AS non_positive_close
  FROM current_rows GROUP BY landing_date, symbol
),
audit AS (
  SELECT e.run_date AS landing_date, e.symbol, 'no_rows' AS issue, CAST(0 AS BIGINT) AS n
  FROM expected e LEFT JOIN file_counts f
       ON f.landing_date = e.run_date AND f.symbol = e.symbol
  WHERE f.symbol IS NULL
  UNION ALL
  SELECT e.run_date, e.symbol, x.issue, CAST(x.n AS BIGINT)
  FROM expected e JOIN file_counts f ON f.landing_date = e.run_date AND f.symbol = e.symbol,
       (VALUES ('null_ohlcv'), ('inverted_range'), ('non_positive_close')) v(issue_name),
       LATERAL (SELECT v.issue_name AS issue,
                       CASE v.issue_name WHEN 'null_ohlcv' THEN f.null_ohlcv
                                         WHEN 'inverted_range' THEN f.inverted_range
                                         ELSE f.non_positive_close END AS n) x
  WHERE x.n > 0
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


RAW_LANDING_SQL = _with(BARS_CTES, """
SELECT landing_date, symbol, date, open, high, low, close, volume, ingested_at, source
FROM current_rows""")

DELIVERY_INDEX_SQL = _with(BARS_CTES, """
SELECT date AS trade_date, landing_date, count(*) AS rows, count(DISTINCT symbol) AS symbols
FROM current_rows GROUP BY ALL""")

CLEAN_BARS_SQL = _with(BARS_CTES, "SELECT * FROM clean_bars")

BAR_QUARANTINE_SQL = _with(BARS_CTES, "SELECT * FROM quarantine")

BAR_FEATURES_SQL = _with(FEATURES_CTES, "SELECT * FROM features")

BAR_FEATURES_ACROSS_GAPS_SQL = _with(BARS_CTES + "," + _features_cte("features_any_gap", None),
                                     "SELECT * FROM features_any_gap")

STAGED_BARS_SQL = _with(STAGED_CTES, "SELECT * FROM staged")

STAGING_DROPS_SQL = _with(STAGED_CTES, """
SELECT f.symbol, f.trade_date, f.volume, f.close FROM features f
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.symbol = f.symbol
                  AND s.trade_date = f.trade_date)""")

ROLLING_METRICS_SQL = _with(MART_CTES, "SELECT * FROM mart")

ROLLING_RETURNS_SQL = _with(MART_CTES,
                            "SELECT symbol, trade_date, return_5d_avg, return_20d_avg FROM mart")
ROLLING_VOLATILITY_SQL = _with(MART_CTES, "SELECT symbol, trade_date, vol_10d, vol_20d FROM mart")
ROLLING_VOLUME_SQL = _with(MART_CTES, """
SELECT symbol, trade_date, avg_volume_20d, volume_ratio_20d FROM mart""")
MOMENTUM_ROC_SQL = _with(MART_CTES, "SELECT symbol, trade_date, roc_5d, roc_20d FROM mart")
DRAWDOWN_20D_SQL = _with(MART_CTES,
                         "SELECT symbol, trade_date, drawdown_from_20d_high FROM mart")
SHARPE_20D_SQL = _with(MART_CTES, "SELECT symbol, trade_date, sharpe_20d FROM mart")
REGIME_LABELS_SQL = _with(MART_CTES,
                          "SELECT symbol, trade_date, vol_regime, trend_label FROM mart")

LATEST_RISK_SNAPSHOT_SQL = _with(MART_CTES, """
SELECT symbol, trade_date, vol_regime, sharpe_20d, drawdown_from_20d_high FROM mart
ORDER BY trade_date DESC, symbol ASC LIMIT 10""")

MARKET_BREADTH_DAILY_SQL = _with(STAGED_CTES, """
SELECT trade_date, count(*) AS symbols,
       count(*) FILTER (WHERE daily_return > 0) AS advancers,
       count(*) FILTER (WHERE daily_return < 0) AS decliners,
       count(*) FILTER (WHERE daily_return = 0) AS unchanged,
       count(*) FILTER (WHERE daily_return IS NULL) AS no_return,
       CASE WHEN count(*) FILTER (WHERE daily_return < 0) <> 0
            THEN count(*) FILTER (WHERE daily_return > 0)
                 / count(*) FILTER (WHERE daily_return < 0) END AS ad_ratio
FROM staged GROUP BY trade_date""")

TOP_MOVERS_DAILY_SQL = _with(STAGED_CTES, """
SELECT trade_date, side, CAST(position AS INTEGER) AS position, symbol, daily_return FROM (
  SELECT trade_date, 'gainer' AS side, symbol, daily_return,
         row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, symbol) AS position
  FROM staged WHERE daily_return IS NOT NULL
  UNION ALL
  SELECT trade_date, 'loser', symbol, daily_return,
         row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, symbol)
  FROM staged WHERE daily_return IS NOT NULL)
WHERE position <= 5""")

REGIME_TRANSITIONS_SQL = _with(MART_CTES, """
SELECT symbol, trade_date, prev_date, from_regime, vol_regime AS to_regime FROM (
  SELECT symbol, trade_date, vol_regime,
         lag(vol_regime) OVER w AS from_regime, lag(trade_date) OVER w AS prev_date
  FROM mart WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
WHERE from_regime IS NOT NULL AND from_regime <> vol_regime""")

TREND_STREAKS_SQL = _with(MART_CTES, """
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date,
       any_value(trend_label) AS trend_label, count(*) AS length
FROM (SELECT *, sum(is_new) OVER (PARTITION BY symbol ORDER BY trade_date
                                  ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT symbol, trade_date, trend_label,
                   CASE WHEN lag(trend_label) OVER (PARTITION BY symbol ORDER BY trade_date)
                             = trend_label THEN 0 ELSE 1 END AS is_new
            FROM mart))
GROUP BY symbol, run""")

MAX_DRAWDOWN_BY_SYMBOL_SQL = _with(MART_CTES, """
SELECT symbol, min(drawdown_from_20d_high) AS worst_drawdown,
       arg_min(trade_date, (drawdown_from_20d_high, trade_date)) AS worst_date,
       count(*) AS rows
FROM mart WHERE drawdown_from_20d_high IS NOT NULL GROUP BY symbol""")

MONTHLY_RETURNS_SQL = _with(STAGED_CTES, """
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS bars,
       coalesce(product(1 + daily_return), 1) - 1 AS compounded_return,
       arg_min(close_price, trade_date) AS first_close,
       arg_max(close_price, trade_date) AS last_close
FROM staged GROUP BY ALL""")

WEEKLY_BARS_SQL = _with(STAGED_CTES, """
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week,
       (array_agg(open_price ORDER BY trade_date))[1] AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, trade_date) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars, max(trade_date) AS last_date
FROM staged GROUP BY ALL""")

SYMBOL_RETURN_STATS_SQL = _with(STAGED_CTES, """
SELECT symbol, count(*) AS bars, count(daily_return) AS returns,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS stdev_return,
       stddev_samp(daily_return) * sqrt(252) AS annual_vol,
       min(daily_return) AS min_return, max(daily_return) AS max_return,
       min(close_price) AS min_close, max(close_price) AS max_close
FROM staged GROUP BY symbol""")

REGIME_DISTRIBUTION_DAILY_SQL = _with(MART_CTES, """
SELECT trade_date,
       count(*) FILTER (WHERE vol_regime = 'high_vol') AS high_vol,
       count(*) FILTER (WHERE vol_regime = 'medium_vol') AS medium_vol,
       count(*) FILTER (WHERE vol_regime = 'low_vol') AS low_vol,
       count(*) FILTER (WHERE trend_label = 'uptrend') AS uptrend,
       count(*) FILTER (WHERE trend_label = 'downtrend') AS downtrend,
       count(*) FILTER (WHERE trend_label = 'sideways') AS sideways
FROM mart GROUP BY trade_date""")

VOLUME_SURGE_EVENTS_SQL = _with(MART_CTES, """
SELECT symbol, trade_date, volume, volume_ratio_20d, daily_return FROM mart
WHERE volume_ratio_20d >= 3""")

GAP_EVENTS_SQL = _with(STAGED_CTES, """
SELECT symbol, trade_date, prev_close, open_price, gap_pct,
       CASE WHEN gap_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM staged WHERE abs(gap_pct) >= 5""")

SYMBOL_DIMENSION_SQL = """
SELECT symbol, sector, market_cap_bucket,
       count(*) OVER (PARTITION BY symbol) > 1 AS conflicted
FROM symbol_meta"""

SECTOR_ENRICHMENT_SQL = _with(SECTOR_CTES, "SELECT * FROM enriched")

SECTOR_PERFORMANCE_SQL = _with(SECTOR_CTES, "SELECT * FROM sector_perf")

SECTOR_LEADERBOARD_SQL = _with(SECTOR_CTES, """
SELECT trade_date, sector, sector_return, breadth_pct, daily_rank FROM sector_perf
ORDER BY trade_date DESC, daily_rank ASC""")

SECTOR_RANK_CHANGES_SQL = _with(SECTOR_CTES, """
SELECT trade_date, sector, daily_rank, prev_rank, prev_rank - daily_rank AS rank_change
FROM (SELECT *, lag(daily_rank) OVER (PARTITION BY sector ORDER BY trade_date) AS prev_rank
      FROM sector_perf)""")

RELATIVE_STRENGTH_VS_SECTOR_SQL = _with(SECTOR_CTES, """
SELECT e.symbol, e.trade_date, e.sector, e.daily_return, p.sector_return,
       e.daily_return - p.sector_return AS excess_return
FROM enriched e LEFT JOIN sector_perf p
  ON e.trade_date = p.trade_date AND e.sector IS NOT DISTINCT FROM p.sector""")

UNMAPPED_SYMBOLS_SQL = _with(STAGED_CTES, """
SELECT symbol, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM staged WHERE symbol NOT IN (SELECT symbol FROM symbol_meta WHERE symbol IS NOT NULL)
GROUP BY symbol""")

SECTOR_NAME_VARIANTS_SQL = """
WITH named AS (
  SELECT symbol, sector, lower(trim(sector)) AS normalised FROM symbol_meta
  WHERE sector IS NOT NULL
),
per_raw AS (
  SELECT sector, normalised, count(DISTINCT symbol) AS symbols FROM named GROUP BY ALL
)
SELECT sector, normalised, symbols FROM per_raw
QUALIFY count(*) OVER (PARTITION BY normalised) > 1"""

LIQUIDITY_LEADERS_SQL = _with(SECTOR_CTES, """
SELECT trade_date, sector, CAST(position AS INTEGER) AS position, symbol, dollar_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, sector
                               ORDER BY dollar_volume DESC NULLS LAST, symbol) AS position
  FROM (SELECT DISTINCT trade_date, sector, symbol, dollar_volume FROM enriched))
WHERE position <= 3""")

RISK_SNAPSHOT_BY_SECTOR_SQL = _with(SECTOR_CTES, """
, latest AS (
  SELECT symbol, trade_date, vol_regime FROM mart
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
),
tagged AS (
  SELECT l.*, d.sector FROM latest l
  LEFT JOIN (SELECT DISTINCT symbol, sector FROM symbol_meta) d ON l.symbol = d.symbol
)
SELECT sector, count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (WHERE vol_regime = 'high_vol') AS high_vol,
       count(DISTINCT symbol) FILTER (WHERE vol_regime = 'medium_vol') AS medium_vol,
       count(DISTINCT symbol) FILTER (WHERE vol_regime = 'low_vol') AS low_vol,
       max(trade_date) AS latest_date
FROM tagged GROUP BY sector""")

SECTOR_MONTHLY_SUMMARY_SQL = _with(SECTOR_CTES, """
SELECT sector, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS days,
       coalesce(product(1 + sector_return), 1) - 1 AS compounded_return,
       avg(breadth_pct) AS mean_breadth_pct, max(sector_return) AS best_day_return
FROM sector_perf GROUP BY ALL""")

SECTOR_RETURN_CORRELATION_SQL = _with(SECTOR_CTES, """
, usable AS (
  SELECT trade_date, sector, sector_return FROM sector_perf
  WHERE sector IS NOT NULL AND sector_return IS NOT NULL
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS dates,
       CASE WHEN count(*) >= 3 AND var_samp(a.sector_return) > 0
                 AND var_samp(b.sector_return) > 0
            THEN corr(a.sector_return, b.sector_return) END AS correlation
FROM usable a JOIN usable b ON a.trade_date = b.trade_date AND a.sector < b.sector
GROUP BY a.sector, b.sector""")

UNIVERSE_MEMBERS_SQL = """
SELECT list_id, list_name, valid_from,
       CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS symbol
FROM (SELECT *, list_filter(list_transform(string_split(symbols, ','), lambda x: trim(x)),
                            lambda x: x <> '') AS names FROM universe_lists)"""

UNIVERSE_ON_DATE_SQL = """
WITH bounds AS (
  SELECT min(valid_from) AS lo, make_date(year(max(valid_from)), 12, 31) AS hi
  FROM universe_lists
),
run_dates AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS t(d)
  WHERE isodow(d) <= 5
),
members AS (
  SELECT list_name, valid_from, unnest(list_filter(
           list_transform(string_split(symbols, ','), lambda x: trim(x)), lambda x: x <> '')) AS symbol
  FROM universe_lists
),
in_force AS (
  SELECT d.run_date, l.list_name, max(l.valid_from) AS valid_from
  FROM run_dates d JOIN universe_lists l ON l.valid_from <= d.run_date
  GROUP BY d.run_date, l.list_name
)
SELECT DISTINCT f.run_date, m.symbol
FROM in_force f JOIN members m ON m.list_name = f.list_name AND m.valid_from = f.valid_from"""

INGEST_COVERAGE_SQL = _with(BARS_CTES + "," + EXPECTED_CTES, "SELECT * FROM coverage")

RAW_AUDIT_SQL = _with(BARS_CTES + "," + EXPECTED_CTES, "SELECT * FROM audit")

RUN_SUMMARY_SQL = _with(BARS_CTES + "," + EXPECTED_CTES, """
SELECT c.run_date, count(*) FILTER (WHERE landed) AS ingested,
       count(*) FILTER (WHERE NOT landed) AS failed,
       coalesce(list_sort(list(symbol) FILTER (WHERE NOT landed)), []) AS failed_symbols,
       coalesce(max(i.issues), 0) AS issues
FROM coverage c
LEFT JOIN (SELECT landing_date, count(*) AS issues FROM audit WHERE issue <> 'no_rows'
           GROUP BY landing_date) i ON i.landing_date = c.run_date
WHERE expected GROUP BY c.run_date""")

NON_TRADING_DAY_BARS_SQL = _with(BARS_CTES, """
SELECT DISTINCT symbol, trade_date, landing_date,
       CASE WHEN isodow(trade_date) >= 6 THEN 'weekend' ELSE 'holiday' END AS reason
FROM resolved
WHERE trade_date IS NOT NULL
  AND (isodow(trade_date) >= 6 OR trade_date IN (SELECT holiday_date FROM holidays))""")

LATE_ROWS_BY_LANDING_SQL = _with(BARS_CTES, """
, files AS (
  SELECT landing_date, symbol, count(DISTINCT ingested_ts) AS instants
  FROM stamped GROUP BY ALL
),
cur AS (
  SELECT landing_date, symbol, count(*) AS n_rows,
         count(*) FILTER (WHERE date < landing_date) AS back_dated,
         count(*) FILTER (WHERE date IS NULL) AS undated,
         CAST(substr(arg_max(ingested_at, ingested_ts), 1, 10) AS DATE) > landing_date AS late
  FROM current_rows GROUP BY landing_date, symbol
)
SELECT c.landing_date, sum(n_rows) AS rows, sum(back_dated) AS back_dated_rows,
       sum(undated) AS undated_rows, count(*) AS files,
       count(*) FILTER (WHERE late) AS late_files,
       count(*) FILTER (WHERE f.instants > 1) AS rewritten_files
FROM cur c JOIN files f USING (landing_date, symbol)
GROUP BY c.landing_date""")

REPEATED_BAR_KEYS_SQL = _with(BARS_CTES, """
SELECT symbol, date AS trade_date,
       count(DISTINCT (landing_date, ingested_ts)) AS writes,
       count(DISTINCT landing_date) AS landings,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS revised
FROM stamped WHERE date IS NOT NULL GROUP BY symbol, date
HAVING count(DISTINCT (landing_date, ingested_ts)) > 1""")

QUARANTINE_SUMMARY_SQL = _with(BARS_CTES, """
SELECT landing_date, reason, count(*) AS rows
FROM (SELECT landing_date, unnest(reasons) AS reason FROM quarantine) GROUP BY ALL""")

GAPS_CTES = BARS_CTES + """,
spans AS (
  SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM clean_bars GROUP BY symbol
),
days AS (
  SELECT s.symbol, CAST(d AS DATE) AS missing_date
  FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
    AND CAST(d AS DATE) > s.lo AND CAST(d AS DATE) < s.hi
),
gaps AS (
  SELECT d.symbol, d.missing_date,
         EXISTS (SELECT 1 FROM quarantine q WHERE q.symbol = d.symbol
                 AND q.trade_date = d.missing_date) AS quarantined
  FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM clean_bars c WHERE c.symbol = d.symbol
                    AND c.trade_date = d.missing_date)
)"""

HISTORY_GAPS_SQL = _with(GAPS_CTES, "SELECT * FROM gaps")

SYMBOL_COVERAGE_SQL = _with(GAPS_CTES, """
SELECT s.symbol, b.first_date, b.last_date, coalesce(b.bars, 0) AS bars,
       coalesce(c.clean, 0) AS clean, coalesce(q.quarantined, 0) AS quarantined,
       coalesce(g.missing_days, 0) AS missing_days
FROM (SELECT DISTINCT symbol FROM raw_bars) s
LEFT JOIN (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
                  count(DISTINCT trade_date) AS bars
           FROM classified WHERE trade_date IS NOT NULL GROUP BY symbol) b USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS clean FROM clean_bars GROUP BY symbol) c USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS quarantined FROM quarantine GROUP BY symbol) q
       USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS missing_days FROM gaps GROUP BY symbol) g
       USING (symbol)""")

TRADING_CALENDAR_SQL = """
WITH bounds AS (
  SELECT make_date(year(min(holiday_date)), 1, 1) AS lo,
         make_date(year(max(holiday_date)), 12, 31) AS hi FROM holidays
)
SELECT CAST(d AS DATE) AS cal_date,
       NOT (isodow(d) >= 6 OR CAST(d AS DATE) IN (SELECT holiday_date FROM holidays))
         AS is_trading_day,
       CASE WHEN isodow(d) >= 6 THEN 'weekend'
            WHEN CAST(d AS DATE) IN (SELECT holiday_date FROM holidays) THEN 'holiday' END
         AS reason
FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS t(d)"""

MART_ASSERTIONS_SQL = _with(STAGED_CTES, """
SELECT *, failing_rows = 0 AS passed FROM (
SELECT 'history' AS model, 'not_null_symbol' AS check_name,
       count(*) FILTER (WHERE symbol IS NULL) AS failing_rows FROM features
UNION ALL SELECT 'history', 'not_null_trade_date', count(*) FILTER (WHERE trade_date IS NULL)
FROM features
UNION ALL SELECT 'history', 'not_null_close', count(*) FILTER (WHERE close IS NULL) FROM features
UNION ALL SELECT 'staging', 'not_null_symbol', count(*) FILTER (WHERE symbol IS NULL) FROM staged
UNION ALL SELECT 'staging', 'not_null_trade_date', count(*) FILTER (WHERE trade_date IS NULL)
FROM staged
UNION ALL SELECT 'staging', 'not_null_close_price', count(*) FILTER (WHERE close_price IS NULL)
FROM staged
UNION ALL SELECT 'staging', 'not_null_volume', count(*) FILTER (WHERE volume IS NULL) FROM staged
UNION ALL SELECT 'staging', 'close_price_non_negative', count(*) FILTER (WHERE close_price < 0)
FROM staged
UNION ALL SELECT 'staging', 'high_not_below_low', count(*) FILTER (WHERE high_price < low_price)
FROM staged)""")

LOOKBACK_SCAN_SQL = _with(BARS_CTES, """
SELECT landing_date, symbol, date, open, high, low, close, volume, ingested_at, source
FROM current_rows
WHERE landing_date BETWEEN (SELECT max(landing_date) FROM raw_bars) - INTERVAL 1 DAY
                       AND (SELECT max(landing_date) FROM raw_bars)""")

RAW_ZONE_COMPACTION_SQL = RAW_LANDING_SQL

BACKFILL_RESUME_SQL = """
WITH bounds AS (
  SELECT (SELECT min(logical_date) FROM pipeline_runs) AS lo,
         (SELECT max(landing_date) FROM raw_bars) AS hi
),
days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
),
latest AS (
  SELECT logical_date, state, run_id FROM pipeline_runs
  QUALIFY row_number() OVER (PARTITION BY logical_date
                             ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT d.run_date, l.state AS last_state, l.run_id AS last_run_id
FROM days d LEFT JOIN latest l ON l.logical_date = d.run_date
WHERE l.state IS NULL OR l.state <> 'success'"""

ROW_COUNT_GATES_SQL = _with(BARS_CTES + "," + _features_cte("features", 1) + "," + EXPECTED_CTES,
                            """
, summary AS (
  SELECT run_date, count(*) FILTER (WHERE landed) AS ingested FROM coverage
  WHERE expected GROUP BY run_date
),
rejected AS (
  SELECT coalesce(trade_date, landing_date) AS run_date, count(*) AS n FROM quarantine
  GROUP BY 1
),
written AS (SELECT trade_date AS run_date, count(*) AS n FROM features GROUP BY 1),
gates AS (
  SELECT r.run_date, coalesce(s.ingested, 0) AS landed_symbols,
         coalesce(j.n, 0) AS rejected, coalesce(w.n, 0) AS written
  FROM run_dates r LEFT JOIN summary s USING (run_date) LEFT JOIN rejected j USING (run_date)
  LEFT JOIN written w USING (run_date)
)
SELECT *, CASE WHEN landed_symbols = 0 THEN 'no_symbols' WHEN written = 0 THEN 'no_rows'
               ELSE 'ok' END AS gate
FROM gates""")

DAILY_RUN_SQL = _with(BARS_CTES + "," + _features_cte("features", 1) + "," + EXPECTED_CTES, """
, day AS (SELECT max(landing_date) AS d FROM raw_bars),
summary AS (
  SELECT run_date, count(*) FILTER (WHERE landed) AS ingested,
         count(*) FILTER (WHERE NOT landed) AS failed
  FROM coverage WHERE expected GROUP BY run_date
),
issue_counts AS (
  SELECT landing_date AS run_date, count(*) AS issues FROM audit WHERE issue <> 'no_rows'
  GROUP BY 1
),
rejected AS (
  SELECT count(*) AS n FROM quarantine, day WHERE coalesce(trade_date, landing_date) = day.d
),
written AS (SELECT count(*) AS n FROM features, day WHERE trade_date = day.d)
SELECT day.d AS run_date,
       NOT (isodow(day.d) >= 6 OR day.d IN (SELECT holiday_date FROM holidays))
         AS is_trading_day,
       coalesce(s.ingested, 0) AS ingested, coalesce(s.failed, 0) AS failed,
       coalesce(i.issues, 0) AS issues, r.n AS rejected, w.n AS written,
       CASE WHEN coalesce(s.ingested, 0) = 0 THEN 'no_symbols'
            WHEN w.n = 0 THEN 'no_rows' ELSE 'ok' END AS gate,
       CASE WHEN coalesce(s.ingested, 0) > 0 AND w.n > 0 THEN w.n ELSE 0 END AS loaded
FROM day LEFT JOIN summary s ON s.run_date = day.d
     LEFT JOIN issue_counts i ON i.run_date = day.d
     CROSS JOIN rejected r CROSS JOIN written w""")

_BAR_CTE_NAMES = ["stamped", "current_rows", "kept", "resolved", "versioned", "classified",
                  "clean_bars", "quarantine", "features"]


def _prefixed(ctes: str, prefix: str, source: str) -> str:
    """The bar CTE chain with every CTE renamed ``prefix + name`` and reading ``source``."""
    text = ctes.replace("FROM raw_bars", f"FROM {source}", 1)
    for name in _BAR_CTE_NAMES:
        text = re.sub(rf"\b{name}\b", prefix + name, text)
    return text


# Features as of the cutoff (rows ingested at or before it) against features over
# all rows; the cutoff is midnight UTC ninety days before the newest landing.
HISTORY_CORRECTION_MERGE_SQL = _with(
    "cutoff AS (SELECT CAST((SELECT max(landing_date) FROM raw_bars) - INTERVAL 90 DAY"
    " AS TIMESTAMP) AS ts),\n"
    "old_raw AS (SELECT * FROM raw_bars WHERE TRY_CAST(ingested_at AS TIMESTAMP)"
    " <= (SELECT ts FROM cutoff)),"
    + _prefixed(FEATURES_CTES, "old_", "old_raw") + "," + FEATURES_CTES, """
SELECT coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.trade_date, o.trade_date) AS trade_date,
       CASE WHEN o.symbol IS NULL THEN 'insert' WHEN n.symbol IS NULL THEN 'delete'
            ELSE 'update' END AS change
FROM old_features o FULL JOIN features n
  ON o.symbol = n.symbol AND o.trade_date = n.trade_date
WHERE o.symbol IS NULL OR n.symbol IS NULL
   OR o.open IS DISTINCT FROM n.open OR o.high IS DISTINCT FROM n.high
   OR o.low IS DISTINCT FROM n.low OR o.close IS DISTINCT FROM n.close
   OR o.volume IS DISTINCT FROM n.volume OR o.prev_close IS DISTINCT FROM n.prev_close
   OR o.daily_return IS DISTINCT FROM n.daily_return OR o.vwap IS DISTINCT FROM n.vwap
   OR o.dollar_volume IS DISTINCT FROM n.dollar_volume
   OR o.intraday_range_pct IS DISTINCT FROM n.intraday_range_pct
   OR o.gap_pct IS DISTINCT FROM n.gap_pct OR o.is_green IS DISTINCT FROM n.is_green""")

MART_BUILD_SQL = _with(SECTOR_CTES, """
SELECT 'staged_bars' AS model, count(*) AS rows FROM staged
UNION ALL SELECT 'rolling_metrics', count(*) FROM mart
UNION ALL SELECT 'sector_performance', count(*) FROM sector_perf""")

BETA_20D_SQL = _with(STAGED_CTES, """
, market AS (SELECT trade_date, avg(daily_return) AS market_return FROM staged GROUP BY 1),
paired AS (
  SELECT s.symbol, s.trade_date, s.daily_return, m.market_return,
         CASE WHEN s.daily_return IS NOT NULL AND m.market_return IS NOT NULL
              THEN s.daily_return END AS r,
         CASE WHEN s.daily_return IS NOT NULL AND m.market_return IS NOT NULL
              THEN m.market_return END AS mk
  FROM staged s LEFT JOIN market m USING (trade_date)
)
SELECT symbol, trade_date, daily_return, market_return,
       CASE WHEN var_samp(mk) OVER w > 0 THEN covar_samp(r, mk) OVER w / var_samp(mk) OVER w END
         AS beta_20d
FROM paired
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)""")

# Keyed by the query name in :mod:`tickwork.plans.reports` and :mod:`tickwork.plans.runs`.
TRADED_CTES = """,
priced AS (
  SELECT *, median(close) OVER (PARTITION BY symbol ORDER BY trade_date
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS usual
  FROM clean_bars
),
traded AS (
  SELECT symbol, trade_date, close, volume, date_trunc('quarter', trade_date) AS quarter,
         close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
  FROM priced
  WHERE volume > 0 AND isodow(trade_date) < 6
    AND trade_date NOT IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
    AND NOT coalesce(close >= 10 * usual OR close <= usual / 10, false)
)"""

LIQUID_INDEX_SQL = _with(BARS_CTES, TRADED_CTES + """,
members AS (
  SELECT quarter + INTERVAL 3 MONTH AS quarter, symbol FROM traded GROUP BY traded.quarter, symbol
  QUALIFY row_number() OVER (PARTITION BY traded.quarter ORDER BY sum(close * volume) DESC, symbol) <= 20
),
daily AS (
  SELECT trade_date, count(ret) AS members, avg(ret) AS index_return
  FROM traded JOIN members USING (quarter, symbol) GROUP BY trade_date HAVING count(ret) > 0
)
SELECT *, 1000 * exp(sum(ln(1 + index_return)) OVER (ORDER BY trade_date)) AS level FROM daily""")

CORRELATION_PEERS_SQL = _with(BARS_CTES, TRADED_CTES + """,
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS days, corr(a.ret, b.ret) AS correlation
  FROM traded a JOIN traded b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS position,
       peer, days, correlation
FROM pairs QUALIFY position <= 10""")

SIGNAL_STRENGTH_SQL = _with(MART_CTES, """,
ahead AS (
  SELECT trade_date, return_5d_avg, return_20d_avg, vol_10d, vol_20d, avg_volume_20d, volume_ratio_20d,
         roc_5d, roc_20d, drawdown_from_20d_high, sharpe_20d,
         lead(close_price, 20) OVER (PARTITION BY symbol ORDER BY trade_date) / close_price - 1 AS forward
  FROM mart
),
long AS (
  UNPIVOT (SELECT * FROM ahead WHERE forward IS NOT NULL)
  ON COLUMNS(* EXCLUDE (trade_date, forward)) INTO NAME metric VALUE value
),
ranked AS (
  SELECT metric, trade_date,
         rank() OVER (PARTITION BY metric, trade_date ORDER BY value)
           + (count(*) OVER (PARTITION BY metric, trade_date, value) - 1) / 2 AS a,
         rank() OVER (PARTITION BY metric, trade_date ORDER BY forward)
           + (count(*) OVER (PARTITION BY metric, trade_date, forward) - 1) / 2 AS b
  FROM long
),
daily AS (
  SELECT metric, trade_date, corr(a, b) AS correlation FROM ranked GROUP BY ALL
  HAVING count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b)
)
SELECT metric, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS days, avg(correlation) AS mean_correlation
FROM daily GROUP BY ALL""")

REPORT_SQL = {
    "liquid_index": LIQUID_INDEX_SQL,
    "signal_strength": SIGNAL_STRENGTH_SQL,
    "correlation_peers": CORRELATION_PEERS_SQL,
    "delivery_index": DELIVERY_INDEX_SQL,
    "raw_landing": RAW_LANDING_SQL,
    "clean_bars": CLEAN_BARS_SQL,
    "bar_quarantine": BAR_QUARANTINE_SQL,
    "bar_features": BAR_FEATURES_SQL,
    "bar_features_across_gaps": BAR_FEATURES_ACROSS_GAPS_SQL,
    "staged_bars": STAGED_BARS_SQL,
    "staging_drops": STAGING_DROPS_SQL,
    "rolling_metrics": ROLLING_METRICS_SQL,
    "rolling_returns": ROLLING_RETURNS_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "rolling_volume": ROLLING_VOLUME_SQL,
    "momentum_roc": MOMENTUM_ROC_SQL,
    "drawdown_20d": DRAWDOWN_20D_SQL,
    "sharpe_20d": SHARPE_20D_SQL,
    "regime_labels": REGIME_LABELS_SQL,
    "latest_risk_snapshot": LATEST_RISK_SNAPSHOT_SQL,
    "market_breadth_daily": MARKET_BREADTH_DAILY_SQL,
    "top_movers_daily": TOP_MOVERS_DAILY_SQL,
    "regime_transitions": REGIME_TRANSITIONS_SQL,
    "trend_streaks": TREND_STREAKS_SQL,
    "max_drawdown_by_symbol": MAX_DRAWDOWN_BY_SYMBOL_SQL,
    "monthly_returns": MONTHLY_RETURNS_SQL,
    "weekly_bars": WEEKLY_BARS_SQL,
    "symbol_return_stats": SYMBOL_RETURN_STATS_SQL,
    "regime_distribution_daily": REGIME_DISTRIBUTION_DAILY_SQL,
    "volume_surge_events": VOLUME_SURGE_EVENTS_SQL,
    "gap_events": GAP_EVENTS_SQL,
    "symbol_dimension": SYMBOL_DIMENSION_SQL,
    "sector_enrichment": SECTOR_ENRICHMENT_SQL,
    "sector_performance": SECTOR_PERFORMANCE_SQL,
    "sector_leaderboard": SECTOR_LEADERBOARD_SQL,
    "sector_rank_changes": SECTOR_RANK_CHANGES_SQL,
    "relative_strength_vs_sector": RELATIVE_STRENGTH_VS_SECTOR_SQL,
    "unmapped_symbols": UNMAPPED_SYMBOLS_SQL,
    "sector_name_variants": SECTOR_NAME_VARIANTS_SQL,
    "liquidity_leaders": LIQUIDITY_LEADERS_SQL,
    "risk_snapshot_by_sector": RISK_SNAPSHOT_BY_SECTOR_SQL,
    "sector_monthly_summary": SECTOR_MONTHLY_SUMMARY_SQL,
    "sector_return_correlation": SECTOR_RETURN_CORRELATION_SQL,
    "universe_members": UNIVERSE_MEMBERS_SQL,
    "universe_on_date": UNIVERSE_ON_DATE_SQL,
    "ingest_coverage": INGEST_COVERAGE_SQL,
    "raw_audit": RAW_AUDIT_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "non_trading_day_bars": NON_TRADING_DAY_BARS_SQL,
    "late_rows_by_landing": LATE_ROWS_BY_LANDING_SQL,
    "repeated_bar_keys": REPEATED_BAR_KEYS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "history_gaps": HISTORY_GAPS_SQL,
    "symbol_coverage": SYMBOL_COVERAGE_SQL,
    "trading_calendar": TRADING_CALENDAR_SQL,
    "mart_assertions": MART_ASSERTIONS_SQL,
    "lookback_scan": LOOKBACK_SCAN_SQL,
    "raw_zone_compaction": RAW_ZONE_COMPACTION_SQL,
    "backfill_resume": BACKFILL_RESUME_SQL,
    "row_count_gates": ROW_COUNT_GATES_SQL,
    "mart_build": MART_BUILD_SQL,
    "daily_run": DAILY_RUN_SQL,
    "history_correction_merge": HISTORY_CORRECTION_MERGE_SQL,
    "beta_20d": BETA_20D_SQL,
}
