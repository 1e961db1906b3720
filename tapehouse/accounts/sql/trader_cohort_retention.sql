WITH placed AS (
    SELECT user_id, ts, date_trunc('month', min(ts) OVER (PARTITION BY user_id)) AS joined
    FROM dated_orders
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (SELECT joined, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, ts)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM placed
JOIN cohorts USING (joined)
GROUP BY cohort, months_since, cohort_size
