WITH days AS (
    SELECT ticker, datetime::DATE AS day, company_name, sum(volume)::BIGINT AS volume
    FROM silver
    WHERE edition = 'all'
    GROUP BY ALL
),
totals AS (
    SELECT today.*,
        sum(past.volume) FILTER (past.day >= date_trunc('month', today.day))::BIGINT
            AS month_volume,
        sum(past.volume) FILTER (past.day >= date_trunc('quarter', today.day))::BIGINT
            AS quarter_volume,
        sum(past.volume) FILTER (
            date_diff('month', past.day, today.day) = 1 AND day(past.day) <= day(today.day)
        )::BIGINT AS prior_month_volume
    FROM days AS today
    JOIN days AS past ON past.ticker = today.ticker AND past.day <= today.day
    GROUP BY ALL
)
SELECT totals.*, if(prior_month_volume > 0, month_volume / prior_month_volume - 1, NULL) AS growth,
    close
FROM totals
LEFT JOIN closes USING (ticker, day)
