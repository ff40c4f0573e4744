"""Reference SQL for the named queries, written independently of the Spark plans.

Each constant is a standalone DuckDB query over the raw tables registered as
views under their own names (``fills``, ``sentiment_index``,
``regime_guidance``, ...). The tests run both and compare the results; they are
a second, plain statement of what each query returns.
"""

# Report rounding scales by 10^d, rounds half to even and scales back, as the
# reports do, so a value whose binary form sits on a tie rounds the same way.

# Cleaned inputs and the account-day, market-day and account tables, as CTEs.
_BASE = r"""
WITH s_ranked AS (
    SELECT TRY_CAST(try_strptime("date", '%Y-%m-%d') AS DATE) AS d, "timestamp" AS t,
           value, classification
    FROM sentiment_index
),
s_first AS (
    SELECT d, arg_min({'v': value, 'c': classification}, t) AS r
    FROM s_ranked WHERE d IS NOT NULL GROUP BY d
),
sentiment AS (
    SELECT d AS date, r.v AS value, regexp_replace(r.c, '^\s+|\s+$', '', 'g') AS sentiment_5
    FROM s_first
),
sentiment_c AS (
    SELECT date, value, sentiment_5,
           CASE WHEN sentiment_5 IN ('Extreme Fear', 'Fear') THEN 'Fear'
                WHEN sentiment_5 IN ('Greed', 'Extreme Greed') THEN 'Greed'
                WHEN sentiment_5 = 'Neutral' THEN 'Neutral' END AS sentiment_binary
    FROM sentiment
),
f_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp_ist, '(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})')
           THEN try(make_timestamp(
               CAST(regexp_extract(timestamp_ist, '^(\d+)-(\d+)-(\d+) (\d+):(\d+)$', 3) AS BIGINT),
               CAST(regexp_extract(timestamp_ist, '^(\d+)-(\d+)-(\d+) (\d+):(\d+)$', 2) AS BIGINT),
               CAST(regexp_extract(timestamp_ist, '^(\d+)-(\d+)-(\d+) (\d+):(\d+)$', 1) AS BIGINT),
               CAST(regexp_extract(timestamp_ist, '^(\d+)-(\d+)-(\d+) (\d+):(\d+)$', 4) AS BIGINT),
               CAST(regexp_extract(timestamp_ist, '^(\d+)-(\d+)-(\d+) (\d+):(\d+)$', 5) AS BIGINT),
               0)) END AS ts
    FROM fills
),
f_clean AS (
    SELECT trade_id, account, coin, ts, CAST(ts AS DATE) AS date, direction, side,
           execution_price, size_usd,
           CASE WHEN isnan(closed_pnl) THEN NULL ELSE closed_pnl END AS closed_pnl, fee,
           CASE WHEN direction IN ('Open Long', 'Buy', 'Short > Long') THEN 1 ELSE 0 END AS is_long,
           CASE WHEN direction IN ('Open Short', 'Sell', 'Long > Short') THEN 1 ELSE 0 END AS is_short,
           CASE WHEN direction IN ('Close Long', 'Close Short') THEN 1 ELSE 0 END AS is_close,
           CASE WHEN closed_pnl > 0 AND NOT isnan(closed_pnl) THEN 1 ELSE 0 END AS is_win
    FROM f_parsed WHERE ts IS NOT NULL
),
dt_core AS (
    SELECT f.account, f.date,
           coalesce(sum(closed_pnl), 0) AS daily_pnl, count(closed_pnl) AS trade_count,
           sum(is_win) AS win_count, sum(is_long) AS long_trades, sum(is_short) AS short_trades,
           sum(is_close) AS close_trades, avg(size_usd) AS avg_size_usd,
           sum(size_usd) AS total_size_usd, avg(execution_price) AS avg_exec_price,
           coalesce(sum(fee), 0) AS total_fee
    FROM f_clean f WHERE f.account IS NOT NULL GROUP BY f.account, f.date
),
dt_base AS (
    SELECT d.*,
           CASE WHEN trade_count > 0 THEN win_count / trade_count END AS win_rate,
           CASE WHEN trade_count > 0 THEN long_trades / trade_count END AS long_ratio,
           daily_pnl - total_fee AS net_pnl_after_fee,
           s.sentiment_5, s.sentiment_binary, s.value
    FROM dt_core d JOIN sentiment_c s ON d.date = s.date
),
acc AS (
    SELECT account, sum(daily_pnl) AS total_pnl, avg(daily_pnl) AS avg_daily_pnl,
           coalesce(stddev_samp(daily_pnl), 0) AS pnl_std, sum(trade_count) AS total_trades,
           count(DISTINCT date) AS trading_days, coalesce(avg(win_rate), 0) AS avg_win_rate,
           coalesce(avg(avg_size_usd), 0) AS avg_size_usd,
           coalesce(avg(long_ratio), 0) AS avg_long_ratio
    FROM dt_base GROUP BY account
),
acc_s AS (
    SELECT *, avg_daily_pnl / (pnl_std + 1e-9) AS sharpe FROM acc
),
edges AS (
    SELECT quantile_cont(total_trades, 0.5) AS tq, quantile_cont(avg_size_usd, 0.5) AS sq,
           quantile_cont(sharpe, 1.0 / 3) AS c1, quantile_cont(sharpe, 2.0 / 3) AS c2
    FROM acc_s
),
profile AS (
    SELECT a.*,
           CASE WHEN total_trades >= tq THEN 'Frequent' ELSE 'Infrequent' END AS freq_segment,
           CASE WHEN avg_size_usd >= sq THEN 'Large Size' ELSE 'Small Size' END AS size_segment,
           CASE WHEN avg_daily_pnl > 0 AND round(avg_win_rate, 12) >= 0.5
                THEN 'Consistent Winner' ELSE 'Others' END AS winner_segment,
           CASE WHEN sharpe <= c1 THEN 'Inconsistent' WHEN sharpe <= c2 THEN 'Moderate'
                ELSE 'Consistent' END AS consistency
    FROM acc_s a, edges
),
daily_trader AS (
    SELECT d.*, p.freq_segment, p.size_segment, p.winner_segment, p.consistency
    FROM dt_base d JOIN profile p USING (account)
),
daily_market AS (
    SELECT f.date, coalesce(sum(closed_pnl), 0) AS total_pnl, count(closed_pnl) AS trade_count,
           count(DISTINCT account) AS unique_traders, avg(size_usd) AS avg_size_usd,
           sum(size_usd) AS total_vol_usd, avg(is_win) AS win_rate, avg(is_long) AS long_ratio,
           coalesce(sum(fee), 0) AS total_fee,
           any_value(s.sentiment_5) AS sentiment_5, any_value(s.sentiment_binary) AS sentiment_binary,
           any_value(s.value) AS value
    FROM f_clean f JOIN sentiment_c s ON f.date = s.date GROUP BY f.date
)
"""

INGEST_SENTIMENT_INDEX_SQL = _BASE + """
SELECT date, value, sentiment_5, sentiment_binary FROM sentiment_c ORDER BY date
"""

INGEST_FILLS_SQL = _BASE + """
SELECT * FROM f_clean
"""

FILL_QUARANTINE_SQL = _BASE + """
SELECT trade_id, account, timestamp_ist FROM f_parsed WHERE ts IS NULL
"""

BUILD_DAILY_MARKET_SQL = _BASE + """
SELECT * FROM daily_market ORDER BY date
"""

BUILD_DAILY_TRADER_SQL = _BASE + """
SELECT account, date, daily_pnl, trade_count, win_count, long_trades, short_trades, close_trades,
       avg_size_usd, total_size_usd, avg_exec_price, total_fee, win_rate, long_ratio,
       net_pnl_after_fee, sentiment_5, sentiment_binary, value,
       freq_segment, size_segment, winner_segment, consistency
FROM daily_trader ORDER BY account, date
"""

BUILD_TRADER_PROFILE_SQL = _BASE + """
SELECT account, total_pnl, avg_daily_pnl, pnl_std, total_trades, trading_days, avg_win_rate,
       avg_size_usd, avg_long_ratio, freq_segment, size_segment, winner_segment, sharpe, consistency
FROM profile ORDER BY account
"""

REGIME_PERFORMANCE_SQL = _BASE + """
SELECT sentiment_binary,
       round_even((quantile_cont(daily_pnl, 0.5)) * 1e4, 0) / 1e4 AS median_pnl,
       round_even((avg(daily_pnl)) * 1e4, 0) / 1e4 AS mean_pnl,
       round_even((avg(win_rate)) * 1e4, 0) / 1e4 AS mean_winrate,
       round_even((stddev_samp(daily_pnl)) * 1e4, 0) / 1e4 AS pnl_std,
       count(*) AS n_obs
FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed')
GROUP BY sentiment_binary ORDER BY sentiment_binary
"""

REGIME_BEHAVIOR_SQL = _BASE + """
SELECT sentiment_binary,
       round_even((avg(trade_count)) * 1e3, 0) / 1e3 AS avg_trade_count,
       round_even((avg(avg_size_usd)) * 1e3, 0) / 1e3 AS avg_size_usd,
       round_even((avg(long_ratio)) * 1e3, 0) / 1e3 AS avg_long_ratio,
       round_even((avg(total_size_usd)) * 1e3, 0) / 1e3 AS avg_total_vol
FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed')
GROUP BY sentiment_binary ORDER BY sentiment_binary
"""

SUMMARY_BINARY_SQL = _BASE + """
SELECT sentiment_binary, count(*) AS observations,
       round_even((quantile_cont(daily_pnl, 0.5)) * 1e3, 0) / 1e3 AS median_pnl,
       round_even((avg(daily_pnl)) * 1e3, 0) / 1e3 AS mean_pnl,
       round_even((stddev_samp(daily_pnl)) * 1e3, 0) / 1e3 AS pnl_std,
       round_even((avg(win_rate)) * 1e3, 0) / 1e3 AS mean_win_rate,
       round_even((avg(trade_count)) * 1e3, 0) / 1e3 AS mean_trade_count,
       round_even((avg(avg_size_usd)) * 1e3, 0) / 1e3 AS mean_size_usd,
       round_even((avg(long_ratio)) * 1e3, 0) / 1e3 AS mean_long_ratio,
       round_even((avg(total_size_usd)) * 1e3, 0) / 1e3 AS mean_volume
FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed')
GROUP BY sentiment_binary ORDER BY sentiment_binary
"""

_CLASSES = """
classes AS (
    SELECT * FROM (VALUES ('Extreme Fear', 1), ('Fear', 2), ('Neutral', 3), ('Greed', 4),
                          ('Extreme Greed', 5)) AS c(sentiment_5, class_rank)
)
"""

SUMMARY_5CLASS_SQL = _BASE + "," + _CLASSES + """
SELECT m.sentiment_5, count(*) AS days,
       round_even((quantile_cont(total_pnl, 0.5)) * 1e2, 0) / 1e2 AS median_pnl,
       round_even((avg(total_pnl)) * 1e2, 0) / 1e2 AS mean_pnl,
       round_even((avg(win_rate)) * 1e2, 0) / 1e2 AS mean_win_rate,
       round_even((avg(long_ratio)) * 1e2, 0) / 1e2 AS mean_long_ratio,
       round_even((avg(trade_count)) * 1e2, 0) / 1e2 AS mean_trade_count,
       round_even((avg(total_vol_usd)) * 1e2, 0) / 1e2 AS mean_volume
FROM daily_market m JOIN classes c USING (sentiment_5)
GROUP BY m.sentiment_5, c.class_rank ORDER BY c.class_rank
"""

VOLUME_BY_SENTIMENT_SQL = _BASE + "," + _CLASSES + """
SELECT c.sentiment_5, c.class_rank, avg(m.total_vol_usd) AS mean_volume
FROM classes c LEFT JOIN daily_market m USING (sentiment_5)
GROUP BY c.sentiment_5, c.class_rank ORDER BY c.class_rank
"""

SENTIMENT_DAY_COUNTS_SQL = _BASE + "," + _CLASSES + """
SELECT c.sentiment_5, c.class_rank, count(*) AS n_days
FROM daily_market m JOIN classes c USING (sentiment_5)
GROUP BY c.sentiment_5, c.class_rank ORDER BY c.class_rank
"""

OVERVIEW_KPIS_SQL = _BASE + """
SELECT count(*) FILTER (WHERE sentiment_binary = 'Fear') AS fear_days,
       count(*) FILTER (WHERE sentiment_binary = 'Greed') AS greed_days,
       quantile_cont(total_pnl, 0.5) FILTER (WHERE sentiment_binary = 'Fear') AS median_pnl_fear,
       quantile_cont(total_pnl, 0.5) FILTER (WHERE sentiment_binary = 'Greed') AS median_pnl_greed,
       avg(win_rate) AS mean_win_rate
FROM daily_market
"""

MARKET_TIMELINE_SQL = _BASE + """
SELECT date, total_pnl, value, sentiment_5, sentiment_binary FROM daily_market ORDER BY date
"""

PNL_QUARTILES_SQL = _BASE + """
SELECT sentiment_binary, count(*) AS n_obs,
       quantile_cont(least(greatest(daily_pnl, -3000), 3000), 0.0) AS p0,
       quantile_cont(least(greatest(daily_pnl, -3000), 3000), 0.25) AS p25,
       quantile_cont(least(greatest(daily_pnl, -3000), 3000), 0.5) AS p50,
       quantile_cont(least(greatest(daily_pnl, -3000), 3000), 0.75) AS p75,
       quantile_cont(least(greatest(daily_pnl, -3000), 3000), 1.0) AS p100
FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed')
GROUP BY sentiment_binary ORDER BY sentiment_binary
"""

TRADER_HISTORY_SQL = _BASE + """
SELECT account, date, daily_pnl, least(greatest(daily_pnl, -5000), 5000) AS pnl_clipped,
       daily_pnl >= 0 AS is_gain,
       sum(daily_pnl) OVER (PARTITION BY account ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
FROM daily_trader ORDER BY account, date
"""

TRAILING_WIN_RATE_SQL = _BASE + """
SELECT a.account, a.date, avg(b.win_rate) AS trailing_win_rate, count(b.date) AS n_prior_days
FROM daily_trader a LEFT JOIN daily_trader b
  ON a.account = b.account AND b.date BETWEEN a.date - INTERVAL 30 DAY AND a.date - INTERVAL 1 DAY
GROUP BY a.account, a.date ORDER BY a.account, a.date
"""

REGIME_DRAWDOWN_SERIES_SQL = _BASE + """
, c AS (
    SELECT sentiment_binary, date,
           row_number() OVER (PARTITION BY sentiment_binary ORDER BY date) - 1 AS day_index,
           total_pnl,
           sum(total_pnl) OVER (PARTITION BY sentiment_binary ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
    FROM daily_market WHERE sentiment_binary IN ('Fear', 'Greed')
)
SELECT *, cum_pnl - running_peak AS drawdown FROM (
    SELECT *, max(cum_pnl) OVER (PARTITION BY sentiment_binary ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak
    FROM c) ORDER BY sentiment_binary, date
"""

REGIME_PLAYBOOK_SQL = _BASE + """
SELECT m.date, m.sentiment_5, g.size_multiplier, g.trade_cap_share, g.trade_frequency,
       g.direction_bias, g.guidance
FROM daily_market m LEFT JOIN regime_guidance g ON g.classification = m.sentiment_5
ORDER BY m.date
"""

DATE_OVERLAP_SQL = _BASE + """
SELECT DISTINCT s.date FROM sentiment_c s JOIN f_clean f ON f.date = s.date ORDER BY s.date
"""

UNMATCHED_TRADE_DAYS_SQL = _BASE + """
SELECT date, count(*) AS n_fills, coalesce(sum(closed_pnl), 0) AS lost_pnl,
       count(DISTINCT account) AS n_accounts
FROM f_clean WHERE date NOT IN (SELECT date FROM sentiment_c)
GROUP BY date ORDER BY date
"""

DATE_COVERAGE_SQL = _BASE + """
SELECT 'sentiment_index' AS source, min(date) AS first_day, max(date) AS last_day,
       count(DISTINCT date) AS n_days FROM sentiment_c
UNION ALL
SELECT 'fills', min(date), max(date), count(DISTINCT date) FROM f_clean
"""

SENTIMENT_LABEL_COUNTS_SQL = _BASE + """
SELECT sentiment_5, count(*) AS n_days FROM sentiment_c WHERE sentiment_5 IS NOT NULL
GROUP BY sentiment_5 ORDER BY n_days DESC, sentiment_5
"""

DIRECTION_MAPPING_AUDIT_SQL = _BASE + """
SELECT direction, count(*) AS n_fills, max(is_long) AS is_long, max(is_short) AS is_short,
       max(is_close) AS is_close, max(is_long) + max(is_short) + max(is_close) > 0 AS mapped
FROM f_clean GROUP BY direction ORDER BY n_fills DESC, direction
"""

FILL_VALUE_COUNTS_SQL = """
SELECT 'coin' AS column_name, coin AS value, count(*) AS n_rows FROM fills GROUP BY coin
UNION ALL SELECT 'side', side, count(*) FROM fills GROUP BY side
UNION ALL SELECT 'direction', direction, count(*) FROM fills GROUP BY direction
"""

DUPLICATE_COUNTS_SQL = """
SELECT 'fills' AS table_name, (SELECT count(*) FROM fills)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM fills)) AS n_duplicates
UNION ALL
SELECT 'sentiment_index', (SELECT count(*) FROM sentiment_index)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM sentiment_index))
"""

SEGMENT_COUNTS_SQL = _BASE + """
SELECT 'freq_segment' AS segment_type, freq_segment AS segment, count(*) AS n_accounts
FROM profile GROUP BY freq_segment
UNION ALL SELECT 'size_segment', size_segment, count(*) FROM profile GROUP BY size_segment
UNION ALL SELECT 'winner_segment', winner_segment, count(*) FROM profile GROUP BY winner_segment
"""

DATASET_STATS_SQL = _BASE + """
SELECT (SELECT count(*) FROM fills) AS n_fills,
       (SELECT count(*) FROM dt_base) AS n_account_days,
       (SELECT count(*) FROM daily_market) AS n_market_days,
       (SELECT count(DISTINCT account) FROM dt_base) AS n_accounts
"""

MODEL_FRAME_SQL = _BASE + """
SELECT account, date, trade_count, avg_size_usd, long_ratio, total_size_usd,
       CASE WHEN sentiment_binary = 'Greed' THEN 1 ELSE 0 END AS sentiment_enc,
       value AS fg_score, CASE WHEN daily_pnl > 0 THEN 1 ELSE 0 END AS target
FROM dt_base
WHERE daily_pnl IS NOT NULL AND trade_count IS NOT NULL AND avg_size_usd IS NOT NULL
  AND long_ratio IS NOT NULL AND win_rate IS NOT NULL AND total_size_usd IS NOT NULL
  AND value IS NOT NULL
ORDER BY account, date
"""

COIN_REGIME_PERFORMANCE_SQL = _BASE + """
SELECT f.coin, s.sentiment_binary, count(*) AS n_fills, count(DISTINCT f.account) AS n_accounts,
       coalesce(sum(f.closed_pnl), 0) AS total_pnl, avg(f.is_win) AS win_rate,
       sum(f.size_usd) AS volume_usd
FROM f_clean f JOIN sentiment_c s ON f.date = s.date
WHERE s.sentiment_binary IN ('Fear', 'Greed')
GROUP BY f.coin, s.sentiment_binary ORDER BY f.coin, s.sentiment_binary
"""

# Query name -> reference SQL.
_SEGMENT_ROWS = """
, seg AS (
    SELECT 'freq_segment' AS segment_type, freq_segment AS segment, sentiment_binary, daily_pnl, win_rate
    FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed')
    UNION ALL
    SELECT 'size_segment', size_segment, sentiment_binary, daily_pnl, win_rate
    FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed')
    UNION ALL
    SELECT 'winner_segment', winner_segment, sentiment_binary, daily_pnl, win_rate
    FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed')
)
"""

SEGMENT_PNL_PIVOT_SQL = _BASE + _SEGMENT_ROWS + """
SELECT segment_type, segment,
       quantile_cont(daily_pnl, 0.5) FILTER (WHERE sentiment_binary = 'Fear') AS fear_median_pnl,
       quantile_cont(daily_pnl, 0.5) FILTER (WHERE sentiment_binary = 'Greed') AS greed_median_pnl
FROM seg GROUP BY segment_type, segment ORDER BY segment_type, segment
"""

SEGMENT_WIN_RATE_PIVOT_SQL = _BASE + _SEGMENT_ROWS + """
SELECT segment_type, segment,
       avg(win_rate) FILTER (WHERE sentiment_binary = 'Fear') AS fear_win_rate,
       avg(win_rate) FILTER (WHERE sentiment_binary = 'Greed') AS greed_win_rate
FROM seg WHERE segment_type IN ('winner_segment', 'freq_segment')
GROUP BY segment_type, segment ORDER BY segment_type, segment
"""

SEGMENT_REGIME_CONTRAST_SQL = _BASE + _SEGMENT_ROWS + """
, per_regime AS (
    SELECT segment_type, segment,
           quantile_cont(daily_pnl, 0.5) FILTER (WHERE sentiment_binary = 'Fear') AS f_median,
           quantile_cont(daily_pnl, 0.5) FILTER (WHERE sentiment_binary = 'Greed') AS g_median,
           avg(daily_pnl) FILTER (WHERE sentiment_binary = 'Fear') AS f_mean,
           avg(daily_pnl) FILTER (WHERE sentiment_binary = 'Greed') AS g_mean,
           avg(win_rate) FILTER (WHERE sentiment_binary = 'Fear') AS f_win,
           avg(win_rate) FILTER (WHERE sentiment_binary = 'Greed') AS g_win
    FROM seg GROUP BY segment_type, segment
), long AS (
    SELECT segment_type, segment, 'median_pnl' AS measure, f_median AS fear_value, g_median AS greed_value
    FROM per_regime
    UNION ALL SELECT segment_type, segment, 'mean_pnl', f_mean, g_mean FROM per_regime
    UNION ALL SELECT segment_type, segment, 'mean_win_rate', f_win, g_win FROM per_regime
)
SELECT segment_type, segment, measure, fear_value, greed_value, greed_value - fear_value AS difference,
       CASE WHEN fear_value = 0 THEN NULL ELSE greed_value / fear_value END AS ratio
FROM long ORDER BY segment_type, segment, measure
"""

WEEKDAY_LONG_RATIO_PIVOT_SQL = _BASE + "," + _CLASSES + """
SELECT c.sentiment_5, c.class_rank,
       avg(m.long_ratio) FILTER (WHERE isodow(m.date) = 1) AS monday,
       avg(m.long_ratio) FILTER (WHERE isodow(m.date) = 2) AS tuesday,
       avg(m.long_ratio) FILTER (WHERE isodow(m.date) = 3) AS wednesday,
       avg(m.long_ratio) FILTER (WHERE isodow(m.date) = 4) AS thursday,
       avg(m.long_ratio) FILTER (WHERE isodow(m.date) = 5) AS friday,
       avg(m.long_ratio) FILTER (WHERE isodow(m.date) = 6) AS saturday,
       avg(m.long_ratio) FILTER (WHERE isodow(m.date) = 7) AS sunday
FROM classes c LEFT JOIN daily_market m USING (sentiment_5)
GROUP BY c.sentiment_5, c.class_rank ORDER BY c.class_rank
"""

REGIME_CONTRAST_SQL = _BASE + """
, s AS (
    SELECT sentiment_binary, quantile_cont(daily_pnl, 0.5) AS median_pnl, avg(daily_pnl) AS mean_pnl,
           stddev_samp(daily_pnl) AS pnl_std, avg(win_rate) AS mean_win_rate,
           avg(trade_count) AS mean_trade_count, avg(avg_size_usd) AS mean_size_usd,
           avg(long_ratio) AS mean_long_ratio, avg(total_size_usd) AS mean_volume
    FROM daily_trader WHERE sentiment_binary IN ('Fear', 'Greed') GROUP BY sentiment_binary
), f AS (SELECT * FROM s WHERE sentiment_binary = 'Fear'),
g AS (SELECT * FROM s WHERE sentiment_binary = 'Greed'),
long AS (
    SELECT 'median_pnl' AS measure, (SELECT median_pnl FROM f) AS fear_value,
           (SELECT median_pnl FROM g) AS greed_value
    UNION ALL SELECT 'mean_pnl', (SELECT mean_pnl FROM f), (SELECT mean_pnl FROM g)
    UNION ALL SELECT 'pnl_std', (SELECT pnl_std FROM f), (SELECT pnl_std FROM g)
    UNION ALL SELECT 'mean_win_rate', (SELECT mean_win_rate FROM f), (SELECT mean_win_rate FROM g)
    UNION ALL SELECT 'mean_trade_count', (SELECT mean_trade_count FROM f), (SELECT mean_trade_count FROM g)
    UNION ALL SELECT 'mean_size_usd', (SELECT mean_size_usd FROM f), (SELECT mean_size_usd FROM g)
    UNION ALL SELECT 'mean_long_ratio', (SELECT mean_long_ratio FROM f), (SELECT mean_long_ratio FROM g)
    UNION ALL SELECT 'mean_volume', (SELECT mean_volume FROM f), (SELECT mean_volume FROM g)
)
SELECT measure, fear_value, greed_value, greed_value - fear_value AS difference,
       CASE WHEN fear_value = 0 THEN NULL ELSE greed_value / fear_value END AS ratio
FROM long
"""

DRAWDOWN_SUMMARY_SQL = _BASE + """
, c AS (
    SELECT sentiment_binary, date,
           row_number() OVER (PARTITION BY sentiment_binary ORDER BY date) - 1 AS day_index,
           sum(total_pnl) OVER (PARTITION BY sentiment_binary ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
    FROM daily_market WHERE sentiment_binary IN ('Fear', 'Greed')
), series AS (
    SELECT *, cum_pnl - max(cum_pnl) OVER (PARTITION BY sentiment_binary ORDER BY date
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown
    FROM c
)
, runs AS (
    SELECT sentiment_binary, count(*) AS run_days FROM (
        SELECT sentiment_binary,
               day_index - row_number() OVER (PARTITION BY sentiment_binary ORDER BY day_index) AS island
        FROM series WHERE drawdown < 0)
    GROUP BY sentiment_binary, island
)
SELECT s.sentiment_binary, count(*) AS n_days, arg_max(s.cum_pnl, s.day_index) AS final_cum_pnl,
       min(s.drawdown) AS max_drawdown,
       coalesce((SELECT max(run_days) FROM runs r WHERE r.sentiment_binary = s.sentiment_binary), 0)
           AS longest_underwater_days
FROM series s GROUP BY s.sentiment_binary ORDER BY s.sentiment_binary
"""

SIZING_SIGNAL_SQL = _BASE + """
, prior_win AS (
    SELECT a.account, a.date, avg(b.win_rate) AS trailing_win_rate
    FROM daily_trader a LEFT JOIN daily_trader b
      ON a.account = b.account AND b.date BETWEEN a.date - INTERVAL 30 DAY AND a.date - INTERVAL 1 DAY
    GROUP BY a.account, a.date
), caps AS (
    SELECT a.account, a.date, avg(b.trade_count) / 2 AS trade_cap
    FROM daily_trader a JOIN daily_trader b
      ON a.account = b.account AND b.sentiment_binary = 'Greed' AND b.date < a.date
    WHERE a.sentiment_binary = 'Fear'
    GROUP BY a.account, a.date
)
SELECT d.account, d.date, d.sentiment_binary,
       CAST(CASE WHEN d.sentiment_binary = 'Fear' THEN 0.7
                 WHEN d.sentiment_binary = 'Greed' AND round(t.trailing_win_rate, 12) > 0.5 THEN 1.5
                 ELSE 1.0 END AS DOUBLE) AS size_multiplier,
       CAST(c.trade_cap AS DOUBLE) AS trade_cap,
       coalesce(d.sentiment_5 = 'Extreme Fear', false) AS flat_flag,
       coalesce(d.sentiment_5 = 'Extreme Greed', false) AS hedge_flag
FROM daily_trader d
LEFT JOIN prior_win t ON t.account = d.account AND t.date = d.date
LEFT JOIN caps c ON c.account = d.account AND c.date = d.date
ORDER BY d.account, d.date
"""

_REGIME_MEANS = ",\n".join(
    f"coalesce(avg({src}) FILTER (WHERE sentiment_binary = '{regime.title()}'), 0) AS {regime}_{name}"
    for regime in ("fear", "greed")
    for name, src in (("pnl", "daily_pnl"), ("trades", "trade_count"), ("win_rate", "win_rate"),
                      ("long_ratio", "long_ratio"), ("size", "avg_size_usd")))

ACCOUNT_REGIME_FEATURES_SQL = _BASE + """
, regime_means AS (
    SELECT account,
""" + _REGIME_MEANS + """
    FROM daily_trader GROUP BY account
), joined AS (
    SELECT p.account, p.total_pnl, p.avg_daily_pnl, p.pnl_std, p.total_trades, p.trading_days,
           p.avg_win_rate, p.avg_size_usd, p.avg_long_ratio, p.freq_segment, p.size_segment,
           p.winner_segment, p.sharpe, p.consistency,
           coalesce(fear_pnl, 0) AS fear_pnl, coalesce(fear_trades, 0) AS fear_trades,
           coalesce(fear_win_rate, 0) AS fear_win_rate, coalesce(fear_long_ratio, 0) AS fear_long_ratio,
           coalesce(fear_size, 0) AS fear_size, coalesce(greed_pnl, 0) AS greed_pnl,
           coalesce(greed_trades, 0) AS greed_trades, coalesce(greed_win_rate, 0) AS greed_win_rate,
           coalesce(greed_long_ratio, 0) AS greed_long_ratio, coalesce(greed_size, 0) AS greed_size
    FROM profile p LEFT JOIN regime_means r USING (account)
)
SELECT *, greed_pnl - fear_pnl AS pnl_greed_lift, fear_long_ratio - greed_long_ratio AS direction_shift,
       greed_win_rate - fear_win_rate AS wr_greed_lift
FROM joined ORDER BY account
"""

# A saved selection keeps a day when it lies in the date range (if both ends are set), its class is
# among the listed classes (if any are listed) and, for binary-only selections, it is a Fear or Greed day.
_SELECTION = """
    (v.start_date IS NULL OR v.end_date IS NULL OR t.date BETWEEN v.start_date AND v.end_date)
    AND (len(v.classes) = 0 OR list_contains(v.classes, t.sentiment_5))
    AND (NOT v.binary_only OR t.sentiment_binary IN ('Fear', 'Greed'))
"""

FILTERED_OVERVIEW_KPIS_SQL = _BASE + """
SELECT v.filter_id,
       count(t.date) FILTER (WHERE t.sentiment_binary = 'Fear') AS fear_days,
       count(t.date) FILTER (WHERE t.sentiment_binary = 'Greed') AS greed_days,
       quantile_cont(t.total_pnl, 0.5) FILTER (WHERE t.sentiment_binary = 'Fear') AS median_pnl_fear,
       quantile_cont(t.total_pnl, 0.5) FILTER (WHERE t.sentiment_binary = 'Greed') AS median_pnl_greed,
       avg(t.win_rate) AS mean_win_rate
FROM view_filters v LEFT JOIN daily_market t ON """ + _SELECTION + """
GROUP BY v.filter_id ORDER BY v.filter_id
"""

FILTERED_SENTIMENT_DAY_COUNTS_SQL = _BASE + "," + _CLASSES + """
SELECT v.filter_id, c.sentiment_5, c.class_rank, count(*) AS n_days
FROM view_filters v JOIN daily_market t ON """ + _SELECTION + """
JOIN classes c ON c.sentiment_5 = t.sentiment_5
GROUP BY v.filter_id, c.sentiment_5, c.class_rank ORDER BY v.filter_id, c.class_rank
"""

FILTERED_REGIME_PERFORMANCE_SQL = _BASE + """
SELECT v.filter_id, t.sentiment_binary,
       round_even(quantile_cont(t.daily_pnl, 0.5) * 1e3, 0) / 1e3 + 0.0 AS median_pnl,
       round_even(avg(t.daily_pnl) * 1e3, 0) / 1e3 + 0.0 AS mean_pnl,
       round_even(avg(t.win_rate) * 1e3, 0) / 1e3 + 0.0 AS mean_winrate,
       round_even(stddev_samp(t.daily_pnl) * 1e3, 0) / 1e3 + 0.0 AS pnl_std,
       count(*) AS n_obs
FROM view_filters v JOIN daily_trader t ON """ + _SELECTION + """
WHERE t.sentiment_binary IN ('Fear', 'Greed')
GROUP BY v.filter_id, t.sentiment_binary ORDER BY v.filter_id, t.sentiment_binary
"""

FILTERED_REGIME_BEHAVIOR_SQL = _BASE + """
SELECT v.filter_id, t.sentiment_binary,
       round_even(avg(t.trade_count) * 1e2, 0) / 1e2 + 0.0 AS avg_trade_count,
       round_even(avg(t.avg_size_usd) * 1e2, 0) / 1e2 + 0.0 AS avg_size_usd,
       round_even(avg(t.long_ratio) * 1e2, 0) / 1e2 + 0.0 AS avg_long_ratio,
       round_even(avg(t.total_size_usd) * 1e2, 0) / 1e2 + 0.0 AS avg_total_vol
FROM view_filters v JOIN daily_trader t ON """ + _SELECTION + """
WHERE t.sentiment_binary IN ('Fear', 'Greed')
GROUP BY v.filter_id, t.sentiment_binary ORDER BY v.filter_id, t.sentiment_binary
"""

FILTERED_REGIME_DRAWDOWN_SQL = _BASE + """
, kept AS (
    SELECT v.filter_id, t.sentiment_binary, t.date, t.total_pnl
    FROM view_filters v JOIN daily_market t ON """ + _SELECTION + """
    WHERE t.sentiment_binary IN ('Fear', 'Greed')
), c AS (
    SELECT filter_id, sentiment_binary, date,
           row_number() OVER (PARTITION BY filter_id, sentiment_binary ORDER BY date) - 1 AS day_index,
           sum(total_pnl) OVER (PARTITION BY filter_id, sentiment_binary ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
    FROM kept
), p AS (
    SELECT *, max(cum_pnl) OVER (PARTITION BY filter_id, sentiment_binary ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak
    FROM c
)
SELECT filter_id, sentiment_binary, date, day_index, cum_pnl, running_peak, cum_pnl - running_peak AS drawdown
FROM p ORDER BY filter_id, sentiment_binary, date
"""

FILTERED_REGIME_CONTRAST_SQL = _BASE + """
, s AS (
    SELECT v.filter_id, t.sentiment_binary, quantile_cont(t.daily_pnl, 0.5) AS median_pnl,
           avg(t.daily_pnl) AS mean_pnl, stddev_samp(t.daily_pnl) AS pnl_std,
           avg(t.win_rate) AS mean_win_rate, avg(t.trade_count) AS mean_trade_count,
           avg(t.avg_size_usd) AS mean_size_usd, avg(t.long_ratio) AS mean_long_ratio,
           avg(t.total_size_usd) AS mean_volume
    FROM view_filters v JOIN daily_trader t ON """ + _SELECTION + """
    WHERE t.sentiment_binary IN ('Fear', 'Greed')
    GROUP BY v.filter_id, t.sentiment_binary
), long AS (
    SELECT * FROM s UNPIVOT INCLUDE NULLS (
        v FOR measure IN (median_pnl, mean_pnl, pnl_std, mean_win_rate, mean_trade_count,
                          mean_size_usd, mean_long_ratio, mean_volume))
), wide AS (
    SELECT filter_id, measure,
           max(v) FILTER (WHERE sentiment_binary = 'Fear') AS fear_value,
           max(v) FILTER (WHERE sentiment_binary = 'Greed') AS greed_value
    FROM long GROUP BY filter_id, measure
)
SELECT filter_id, measure, fear_value, greed_value, greed_value - fear_value AS difference,
       CASE WHEN fear_value = 0 THEN NULL ELSE greed_value / fear_value END AS ratio
FROM wide ORDER BY filter_id, measure
"""

WITHIN_ACCOUNT_REGIME_EFFECT_SQL = _BASE + """
, measured AS (
    UNPIVOT (
        SELECT account, date, CAST(sentiment_binary = 'Greed' AS INT) AS g,
               CAST(daily_pnl AS DOUBLE) AS daily_pnl, CAST(win_rate AS DOUBLE) AS win_rate,
               CAST(trade_count AS DOUBLE) AS trade_count, CAST(avg_size_usd AS DOUBLE) AS avg_size_usd,
               CAST(long_ratio AS DOUBLE) AS long_ratio, CAST(total_size_usd AS DOUBLE) AS total_size_usd
        FROM dt_base WHERE sentiment_binary IN ('Fear', 'Greed')
    ) ON daily_pnl, win_rate, trade_count, avg_size_usd, long_ratio, total_size_usd INTO NAME measure VALUE y
),
centred AS (
    SELECT m.*, m.y - a.y AS dy, m.g - a.g AS dg, a.both_regimes
    FROM measured m JOIN (
        SELECT measure, account, avg(y) AS y, avg(g) AS g, min(g) < max(g) AS both_regimes
        FROM measured GROUP BY ALL) a USING (measure, account)
),
totals AS (
    SELECT measure, count(*) AS n_rows, count(DISTINCT account) FILTER (both_regimes) AS n_accounts,
           avg(y) FILTER (g = 1) - avg(y) FILTER (g = 0) AS pooled_gap,
           sum(dg * dg) AS gg, CASE WHEN n_accounts > 0 THEN sum(dg * dy) / sum(dg * dg) END AS within_gap
    FROM centred GROUP BY measure
),
days AS (
    SELECT measure, date, sum(dg * (dy - within_gap * dg)) AS s FROM centred JOIN totals USING (measure) GROUP BY ALL
),
names AS (
    SELECT unnest(['daily_pnl', 'win_rate', 'trade_count', 'avg_size_usd', 'long_ratio', 'total_size_usd']) AS measure
)
SELECT measure, coalesce(n_rows, 0) AS n_rows, coalesce(n_accounts, 0) AS n_accounts, pooled_gap, within_gap,
       CASE WHEN n_accounts > 0 THEN sqrt(e.squares) / gg END AS std_error
FROM names LEFT JOIN totals USING (measure)
LEFT JOIN (SELECT measure, sum(s * s) AS squares FROM days GROUP BY measure) e USING (measure)
"""

HERDING_BY_SENTIMENT_SQL = _BASE + """
, nets AS (
    SELECT date, coin, account, sum(CASE side WHEN 'BUY' THEN size_usd WHEN 'SELL' THEN -size_usd END) AS net
    FROM f_clean WHERE account IS NOT NULL GROUP BY ALL HAVING abs(net) > 0.005
),
coins AS (
    SELECT date, coin, count(*) AS n, count(*) FILTER (net > 0) AS b FROM nets GROUP BY ALL
),
chances AS (
    SELECT date, sum(b) / sum(n) AS p FROM coins GROUP BY date
),
compared AS (
    SELECT c.*, p, abs(b / n - p) AS deviation,
           CASE WHEN p IN (0, 1) THEN 0 ELSE list_sum([
               abs(x / n - p) * exp(lgamma(n + 1) - CASE WHEN x > 0 THEN lgamma(x + 1) ELSE 0 END
                                    - CASE WHEN x < n THEN lgamma(n - x + 1) ELSE 0 END + x * ln(p) + (n - x) * ln(1 - p))
               for x in range(0, n + 1)]) END AS expected
    FROM coins c JOIN chances USING (date) WHERE n >= 2
)
SELECT date, coin, sentiment_5, n AS n_accounts, b AS n_buyers, deviation, expected,
       round(deviation - expected, 9) AS herding
FROM compared JOIN sentiment_c USING (date)
"""

REFERENCE_SQL = {
    "ingest_sentiment_index": INGEST_SENTIMENT_INDEX_SQL,
    "ingest_fills": INGEST_FILLS_SQL,
    "fill_quarantine": FILL_QUARANTINE_SQL,
    "build_daily_market": BUILD_DAILY_MARKET_SQL,
    "build_daily_trader": BUILD_DAILY_TRADER_SQL,
    "build_trader_profile": BUILD_TRADER_PROFILE_SQL,
    "regime_performance": REGIME_PERFORMANCE_SQL,
    "regime_behavior": REGIME_BEHAVIOR_SQL,
    "summary_binary": SUMMARY_BINARY_SQL,
    "summary_5class": SUMMARY_5CLASS_SQL,
    "volume_by_sentiment": VOLUME_BY_SENTIMENT_SQL,
    "sentiment_day_counts": SENTIMENT_DAY_COUNTS_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "market_timeline": MARKET_TIMELINE_SQL,
    "pnl_quartiles": PNL_QUARTILES_SQL,
    "regime_playbook": REGIME_PLAYBOOK_SQL,
    "date_overlap": DATE_OVERLAP_SQL,
    "unmatched_trade_days": UNMATCHED_TRADE_DAYS_SQL,
    "date_coverage": DATE_COVERAGE_SQL,
    "sentiment_label_counts": SENTIMENT_LABEL_COUNTS_SQL,
    "direction_mapping_audit": DIRECTION_MAPPING_AUDIT_SQL,
    "fill_value_counts": FILL_VALUE_COUNTS_SQL,
    "duplicate_counts": DUPLICATE_COUNTS_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
    "dataset_stats": DATASET_STATS_SQL,
    "model_frame": MODEL_FRAME_SQL,
    "within_account_regime_effect": WITHIN_ACCOUNT_REGIME_EFFECT_SQL,
    "herding_by_sentiment": HERDING_BY_SENTIMENT_SQL,
    "coin_regime_performance": COIN_REGIME_PERFORMANCE_SQL,
    "segment_pnl_pivot": SEGMENT_PNL_PIVOT_SQL,
    "segment_win_rate_pivot": SEGMENT_WIN_RATE_PIVOT_SQL,
    "segment_regime_contrast": SEGMENT_REGIME_CONTRAST_SQL,
    "weekday_long_ratio_pivot": WEEKDAY_LONG_RATIO_PIVOT_SQL,
    "regime_contrast": REGIME_CONTRAST_SQL,
    "account_regime_features": ACCOUNT_REGIME_FEATURES_SQL,
    "filtered_overview_kpis": FILTERED_OVERVIEW_KPIS_SQL,
    "filtered_sentiment_day_counts": FILTERED_SENTIMENT_DAY_COUNTS_SQL,
    "filtered_regime_performance": FILTERED_REGIME_PERFORMANCE_SQL,
    "filtered_regime_behavior": FILTERED_REGIME_BEHAVIOR_SQL,
    "filtered_regime_drawdown": FILTERED_REGIME_DRAWDOWN_SQL,
    "filtered_regime_contrast": FILTERED_REGIME_CONTRAST_SQL,
}
