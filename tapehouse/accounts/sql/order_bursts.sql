WITH loads AS (
    SELECT user_id, ts,
        count(*) OVER (
            PARTITION BY user_id ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING
        ) AS recent
    FROM dated_orders
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, ts::DATE AS day, max(recent) AS peak_orders,
    first(ts ORDER BY recent DESC, ts) AS peak_time, count(*) AS day_orders
FROM loads
GROUP BY ALL
HAVING peak_orders >= 10
