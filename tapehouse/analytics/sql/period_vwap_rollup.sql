WITH spread AS (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM trades)
SELECT grain, date_trunc(grain, ts)::DATE AS period_start, ticker, count(*) AS trade_count,
    sum(shares)::BIGINT AS volume, sum(shares * units) / 1e6 AS turnover, turnover / volume AS vwap
FROM spread
GROUP BY GROUPING SETS ((grain, period_start, ticker), (grain, period_start))
