SELECT date_trunc('hour', ts) AS datetime, ticker, count(*) AS trade_count,
    sum(shares)::BIGINT AS volume, sum(shares * price) / sum(shares) AS vwap
FROM trades
WHERE received_at < date_trunc('hour', ts) + INTERVAL 2 HOUR
GROUP BY ALL
