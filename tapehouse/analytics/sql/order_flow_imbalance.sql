WITH daily AS (
    SELECT ts::DATE AS day, ticker,
        sum(if(action = 'buy', shares, 0))::BIGINT AS buy_volume,
        sum(if(action = 'sell', shares, 0))::BIGINT AS sell_volume,
        sum(if(action IN ('buy', 'sell'), 0, shares))::BIGINT AS other_volume,
        count(DISTINCT user_id) FILTER (action = 'buy') AS buyers,
        count(DISTINCT user_id) FILTER (action = 'sell') AS sellers
    FROM trades
    GROUP BY ALL
)
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance,
    (sum(buy_volume - sell_volume) OVER (PARTITION BY ticker ORDER BY day))::BIGINT
        AS cumulative_net
FROM daily
