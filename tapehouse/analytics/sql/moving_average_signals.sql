WITH averaged AS (
    SELECT ticker, day, close, avg(close) OVER short AS short_avg, avg(close) OVER long AS long_avg,
        4 * sum(units) OVER short > sum(units) OVER long AS above
    FROM closes
    WINDOW short AS (PARTITION BY ticker ORDER BY day ROWS 4 PRECEDING),
        long AS (PARTITION BY ticker ORDER BY day ROWS 19 PRECEDING)
    QUALIFY count(*) OVER long = 20
)
SELECT ticker, day, if(above, 'up', 'down') AS signal, close, short_avg, long_avg
FROM averaged
QUALIFY above <> lag(above) OVER (PARTITION BY ticker ORDER BY day)
