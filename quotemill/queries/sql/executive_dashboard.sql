-- The signals with volatility, production and the month's events.
SELECT pair_id, month_start, s.a_avg, s.b_avg, a_return_pct, b_return_pct,
    100 * a_volatility AS a_vol_pct, 100 * b_volatility AS b_vol_pct,
    s.dxy, inflation_yoy_pct, s.vix, vix_regime, vix_change, vix_vol_of_vol,
    production, granularity, corr_ab_12m, corr_dxy_12m, corr_vix_12m,
    (SELECT string_agg(description, '; ' ORDER BY event_date, description)
        FROM market_events
        WHERE date_trunc('month', event_date) = s.month_start) AS event_in_month
FROM market_signals s JOIN monthly_panel USING (pair_id, month_start)
