SELECT ts AS timestamp,
    sign(sum(units)) * (
        (abs(sum(units)) + 500 * count(units)) // nullif(1000 * count(units), 0)
    ) / 100 AS index_value,
    count(units) AS price_count
FROM feed
GROUP BY ts
