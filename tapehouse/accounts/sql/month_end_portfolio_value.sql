WITH months AS (
    SELECT DISTINCT strftime(ts, '%Y-%m') AS month,
        date_trunc('month', ts) + INTERVAL 1 MONTH AS month_end
    FROM quotes
),
positions AS (
    SELECT user_id, ticker, month, month_end, sum(signed_shares) AS held
    FROM account_trades
    JOIN months ON ts < month_end
    GROUP BY ALL
)
SELECT user_id, month, count(*) FILTER (held <> 0) AS open_positions,
    count(*) FILTER (held <> 0 AND units IS NULL) AS unpriced_positions,
    coalesce(sum(held * units) FILTER (held > 0), 0) / 1e6 AS long_value,
    coalesce(sum(held * units) FILTER (held < 0), 0) / 1e6 AS short_value
FROM positions
ASOF LEFT JOIN quotes ON positions.ticker = quotes.ticker AND month_end > ts
GROUP BY ALL
