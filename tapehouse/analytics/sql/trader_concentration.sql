WITH accounts AS (
    SELECT strftime(ts, '%Y-%m') AS month, ticker, user_id, sum(shares) AS traded
    FROM trades
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT month, ticker, sum(traded)::BIGINT AS volume, count(*) AS traders,
    first(user_id ORDER BY traded DESC, user_id) AS top_user,
    list_sum(list(traded ORDER BY traded DESC)[:5]) / volume AS top5_share,
    sum(traded * traded) / volume / volume AS concentration
FROM accounts
GROUP BY month, ticker
