SELECT strftime(ts, '%Y-%m') AS month, trades.ticker, coalesce(notice.listed, false) AS listed,
    CASE WHEN notice.listed THEN notice.company_name END AS company_name, count(*) AS trade_count,
    sum(shares)::BIGINT AS volume, sum(shares * price) / sum(shares) AS vwap
FROM trades
ASOF LEFT JOIN remaining_changes AS notice ON trades.ticker = notice.ticker AND ts >= effective_at
GROUP BY ALL
