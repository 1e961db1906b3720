WITH lots AS (
    SELECT *, sum(shares) OVER (
        PARTITION BY user_id, ticker, action ORDER BY ts, doc_id, line_no
    ) AS last_share
    FROM account_trades
),
matches AS (
    SELECT user_id, ticker, strftime(greatest(buy.ts, sell.ts), '%Y-%m') AS month,
        least(buy.last_share, sell.last_share)
            - greatest(buy.last_share - buy.shares, sell.last_share - sell.shares) AS paired,
        buy.units AS paid, sell.units AS received
    FROM (SELECT * FROM lots WHERE action = 'buy') AS buy
    JOIN (SELECT * FROM lots WHERE action = 'sell') AS sell USING (user_id, ticker)
)
SELECT user_id, ticker, month, sum(paired)::BIGINT AS matched_shares,
    sum(paired * received) / 1e6 AS proceeds, sum(paired * paid) / 1e6 AS cost,
    sum(paired * (received - paid)) / 1e6 AS gain
FROM matches
WHERE paired > 0
GROUP BY ALL
