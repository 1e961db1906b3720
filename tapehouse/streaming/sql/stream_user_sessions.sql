WITH placed AS (
    SELECT user_id, ts,
        coalesce(list_sum([line.shares FOR line IN transactions IF line.shares > 0]), 0) AS shares,
        ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECOND AS is_new
    FROM dated_orders
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM placed
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS order_count,
    sum(shares)::BIGINT AS volume
FROM numbered
GROUP BY user_id, session_no
