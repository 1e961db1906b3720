WITH unregistered AS (
    SELECT ticker, upper(trim(ticker, ' ')) AS tidy, count(*) AS line_count,
        coalesce(sum(shares), 0)::BIGINT AS volume
    FROM lines
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM company_info)
    GROUP BY ALL
)
SELECT unregistered.ticker, line_count, volume,
    CASE
        WHEN company_info.ticker IS NOT NULL THEN 'misspelled'
        WHEN final_ticker IS NOT NULL THEN 'retired'
        WHEN named.ticker IS NOT NULL THEN 'not_in_register'
        ELSE 'unknown'
    END AS cause,
    coalesce(company_info.ticker, final_ticker, named.ticker) AS meant
FROM unregistered
LEFT JOIN company_info ON company_info.ticker = tidy
LEFT JOIN successors ON successors.ticker = tidy
LEFT JOIN (SELECT DISTINCT ticker FROM changes WHERE listed) AS named ON named.ticker = tidy
