SELECT ticker, ts AS timestamp, price, median(price) OVER nearby AS local_median
FROM quotes
WINDOW nearby AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER nearby >= 3
    AND (units > 2 * median(units) OVER nearby OR 2 * units < median(units) OVER nearby)
