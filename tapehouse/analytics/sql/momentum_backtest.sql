WITH numbered AS (
    SELECT ticker, day, close, dense_rank() OVER (ORDER BY day) AS day_no FROM closes
),
placed AS (
    SELECT now.ticker, now.day, now.day_no,
        (
            SELECT arg_max(close, day_no) FROM numbered
            WHERE ticker = now.ticker AND day_no <= now.day_no + 5
        ) / now.close - 1 AS later_return,
        ceil(
            5 * row_number() OVER (
                PARTITION BY now.day ORDER BY round(now.close / past.close, 8), now.ticker
            ) / count(*) OVER (PARTITION BY now.day)
        )::INTEGER AS quintile
    FROM numbered AS now
    JOIN numbered AS past ON past.ticker = now.ticker AND past.day_no = now.day_no - 20
    WHERE now.day_no % 5 = 1 AND now.day_no < (SELECT max(day_no) FROM numbered)
),
periods AS (
    SELECT now.day, now.quintile, count(*) AS members, count(*) - count(past.ticker) AS entrants,
        avg(now.later_return) AS period_return
    FROM placed AS now
    LEFT JOIN placed AS past
        ON (past.ticker, past.quintile, past.day_no) = (now.ticker, now.quintile, now.day_no - 5)
    GROUP BY ALL
)
SELECT *, product(1 + period_return) OVER (PARTITION BY quintile ORDER BY day) AS wealth
FROM periods
