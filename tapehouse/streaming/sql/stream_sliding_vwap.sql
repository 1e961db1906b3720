SELECT ticker, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
    count(*) AS trade_count, sum(shares)::BIGINT AS volume,
    sum(shares * price) / sum(shares) AS vwap
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM trades)
GROUP BY ALL
