SELECT day, if(daily_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY day, side ORDER BY round(abs(daily_return), 8) DESC, ticker
    )::INTEGER AS place,
    ticker, company_name, daily_return, count(*) OVER (PARTITION BY day, side) AS side_count
FROM closes
JOIN company_info USING (ticker)
WHERE daily_return <> 0
QUALIFY place <= 5
