-- Mean closes around each event.
WITH calendar AS (
    SELECT list(DISTINCT {event_date: event_date, event_type: event_type, description: description})
        AS entries
    FROM market_events
), wanted AS (
    SELECT pair_id, unnest((SELECT entries FROM calendar), recursive := true) FROM asset_pairs
), closes AS (
    SELECT pair_id, a.trade_date, a.close_price AS a_close, b.close_price AS b_close
    FROM asset_pairs
    JOIN clean_closes a ON a.symbol = symbol_a
    LEFT JOIN clean_closes b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
)
SELECT wanted.*,
    avg(a_close) FILTER (trade_date <= event_date) AS a_avg_before,
    avg(a_close) FILTER (trade_date >= event_date) AS a_avg_after,
    avg(b_close) FILTER (trade_date <= event_date) AS b_avg_before,
    avg(b_close) FILTER (trade_date >= event_date) AS b_avg_after
FROM wanted
LEFT JOIN closes ON closes.pair_id = wanted.pair_id
    AND trade_date BETWEEN event_date - 30 AND event_date + 30
GROUP BY ALL
