WITH compared AS (
    SELECT trade.*, CASE WHEN quote.ts >= trade.ts - INTERVAL 2 HOUR THEN quote.units END AS fair
    FROM account_trades AS trade
    ASOF LEFT JOIN quotes AS quote ON trade.ticker = quote.ticker AND trade.ts >= quote.ts
)
SELECT user_id, count(*) AS trade_count, count(fair) AS quoted_trades,
    sum(signed_shares * (units - fair)) / 1e6 AS slippage,
    10000 * sum(signed_shares * (units - fair)) / sum(shares * fair) AS slippage_bps
FROM compared
GROUP BY user_id
