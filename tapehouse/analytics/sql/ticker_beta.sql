WITH fitted AS (
    SELECT ticker, count(*) AS pair_count,
        count(DISTINCT index_return) > 1 AS index_varies,
        count(DISTINCT daily_return) > 1 AS ticker_varies,
        regr_slope(daily_return, index_return) AS slope,
        regr_intercept(daily_return, index_return) AS intercept,
        corr(daily_return, index_return) AS pearson
    FROM closes_with_index
    WHERE daily_return IS NOT NULL AND index_return IS NOT NULL
    GROUP BY ticker
)
SELECT ticker, pair_count, CASE WHEN index_varies THEN slope END AS beta,
    CASE WHEN index_varies THEN intercept END AS alpha,
    CASE WHEN index_varies AND ticker_varies THEN pearson END AS correlation
FROM fitted
WHERE pair_count >= 20
