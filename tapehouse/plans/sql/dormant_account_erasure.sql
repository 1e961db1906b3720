WITH stored AS (
    SELECT 'order_docs' AS source, received_at AS time, user_id, transaction_id,
        list_sum([line.shares FOR line IN transactions]) AS shares
    FROM order_docs
    UNION ALL
    SELECT 'broker_lines', timestamp, user_id, transaction_id, shares FROM broker_lines
),
judged AS (
    SELECT *, user_id IS NOT NULL AND NOT coalesce(
        bool_or(time >= '2024-12-01') OVER (PARTITION BY user_id), false
    ) AS erased
    FROM stored
)
SELECT source, coalesce(strftime(time, '%Y-%m'), 'unknown') AS month,
    if(erased, NULL, user_id) AS user_id, erased, count(*) AS row_count,
    count(DISTINCT transaction_id) FILTER (NOT erased) AS order_ids,
    coalesce(sum(shares), 0)::BIGINT AS volume
FROM judged
GROUP BY 1, 2, 3, 4
