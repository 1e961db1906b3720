WITH ranked AS (
    SELECT date_trunc('month', ts) AS first_day, ticker, company_name,
        sum(shares * units) / 1e6 AS turnover,
        sum(shares * units) / sum(sum(shares * units)) OVER (PARTITION BY first_day)
            AS market_share,
        row_number() OVER (
            PARTITION BY first_day ORDER BY sum(shares * units) DESC, ticker
        )::INTEGER AS place
    FROM trades
    JOIN company_info USING (ticker)
    GROUP BY first_day, ticker, company_name
)
SELECT strftime(ranked.first_day, '%Y-%m') AS month, ranked.place, ranked.ticker,
    ranked.company_name, ranked.turnover, ranked.market_share, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.ticker = ranked.ticker AND earlier.first_day + INTERVAL 1 MONTH = ranked.first_day
WHERE ranked.place <= 10
