WITH hours AS (
    SELECT ticker, date_trunc('hour', ts) AS datetime, sum(shares)::BIGINT AS volume
    FROM trades
    GROUP BY ALL
)
SELECT *, avg(volume) OVER recent AS baseline, volume / baseline AS ratio
FROM hours
WINDOW recent AS (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 40 AND 40 * volume > 5 * sum(volume) OVER recent
