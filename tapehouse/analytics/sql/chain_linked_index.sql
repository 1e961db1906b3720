WITH days AS (
    SELECT day, count(price_ratio) AS members, coalesce(geomean(price_ratio), 1) AS factor
    FROM closes
    GROUP BY day
)
SELECT *, 1000 * product(factor) OVER (ORDER BY day) AS level FROM days
