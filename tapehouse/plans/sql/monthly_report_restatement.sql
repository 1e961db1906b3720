WITH monthly AS (SELECT * FROM report_rows WHERE report = 'monthly')
SELECT later.period AS month, later.ticker,
    if(earlier.ticker IS NULL, 'added', 'revised') AS change,
    earlier.volume AS old_volume, later.volume AS new_volume,
    earlier.avg_price AS old_avg_price, later.avg_price AS new_avg_price
FROM (SELECT * FROM monthly WHERE edition = 'all') AS later
LEFT JOIN (SELECT * FROM monthly WHERE edition = 'month') AS earlier
    ON earlier.period = later.period AND earlier.ticker = later.ticker
WHERE earlier.volume IS DISTINCT FROM later.volume
    OR earlier.avg_price IS DISTINCT FROM later.avg_price
