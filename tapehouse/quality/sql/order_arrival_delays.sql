WITH delays AS (
    SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
    FROM dated_orders
    WHERE ts IS NOT NULL
)
SELECT ts::DATE AS day, count(*) AS order_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (received_at >= date_trunc('hour', ts) + INTERVAL 1 HOUR) AS late_count,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY ALL
