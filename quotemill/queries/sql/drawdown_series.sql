-- The distance of each close from the peak so far.
SELECT symbol, trade_date, close_price,
    max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS running_peak,
    round((100 * (close_price / running_peak - 1))::DECIMAL(38, 12), 2)::DOUBLE AS drawdown_pct
FROM stage_daily_bars
