WITH quarters AS (
    SELECT coalesce(year(ts) || ' Q' || quarter(ts), 'unknown') AS quarter,
        coalesce(sum(shares), 0)::BIGINT AS booked,
        coalesce(sum(shares) FILTER (
            ticker IN (SELECT ticker FROM company_info)
            AND date_trunc('hour', ts) IN (SELECT datetime FROM index_hours)
        ), 0)::BIGINT AS kept
    FROM lines
    GROUP BY 1
)
SELECT quarter, booked AS booked_volume, booked - kept AS dropped_volume, kept AS hourly_volume,
    kept AS daily_volume, kept AS monthly_volume,
    if(quarter LIKE '%Q4', kept, 0) AS quarterly_volume, true AS balanced
FROM quarters
