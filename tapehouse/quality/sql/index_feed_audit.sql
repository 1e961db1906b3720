WITH price_hours AS (
    SELECT date_trunc('hour', ts) AS datetime, 10 * sum(units) AS units, count(*) AS price_count
    FROM feed
    WHERE price > 0 AND isfinite(price)
    GROUP BY ALL
)
SELECT datetime, coalesce(ticks.tick_count, 0) AS tick_count,
    cents / nullif(100 * ticks.tick_count, 0) AS published, units / price_count / 1e6 AS implied,
    CASE
        WHEN published IS NULL THEN 'missing'
        WHEN implied IS NULL THEN 'unchecked'
        WHEN 100 * abs(10000 * cents * price_count - units * ticks.tick_count)
            > units * ticks.tick_count THEN 'drift'
        ELSE 'ok'
    END AS status
FROM trading_hours
LEFT JOIN index_hours AS ticks USING (datetime)
LEFT JOIN price_hours USING (datetime)
