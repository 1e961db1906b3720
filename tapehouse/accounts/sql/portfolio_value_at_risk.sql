WITH exposures AS (
    SELECT user_id, ticker, sum(signed_shares) * any_value(close) AS exposure
    FROM account_trades
    JOIN (SELECT ticker, arg_max(close, day) AS close FROM closes GROUP BY ALL) USING (ticker)
    GROUP BY ALL
    HAVING sum(signed_shares) <> 0
),
scenarios AS (
    SELECT *, unnest((SELECT list(DISTINCT day) FROM closes WHERE daily_return IS NOT NULL)) AS day
    FROM exposures
),
worst AS (
    SELECT user_id, sum(exposure * coalesce(daily_return, 0)) AS result
    FROM scenarios
    LEFT JOIN closes USING (ticker, day)
    GROUP BY user_id, day
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY result)
        <= (count(*) OVER (PARTITION BY user_id) + 19) // 20
)
SELECT user_id, gross_exposure, -max(result) AS value_at_risk, -avg(result) AS expected_shortfall
FROM (SELECT user_id, sum(abs(exposure)) AS gross_exposure FROM exposures GROUP BY ALL)
LEFT JOIN worst USING (user_id)
GROUP BY ALL
