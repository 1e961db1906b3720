WITH covered AS (
    SELECT DISTINCT ticker, datetime
    FROM quotes
    JOIN trading_hours ON datetime = date_trunc('hour', ts)
),
lives AS (
    SELECT ticker, min(datetime) AS first_hour, max(datetime) AS last_hour FROM covered GROUP BY ALL
),
silent AS (
    SELECT ticker, datetime
    FROM lives
    JOIN trading_hours ON datetime BETWEEN first_hour AND last_hour
    EXCEPT
    SELECT * FROM covered
)
SELECT silent.ticker, min(silent.datetime) AS gap_start, max(silent.datetime) AS gap_end,
    count(*) AS missing_hours
FROM silent
ASOF JOIN covered ON silent.ticker = covered.ticker AND silent.datetime > covered.datetime
GROUP BY silent.ticker, covered.datetime
