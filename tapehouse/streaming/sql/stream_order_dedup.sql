WITH passing AS (
    SELECT DISTINCT transaction_id, timestamp, user_id, transactions
    FROM order_docs
    WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT transaction_id, timestamp, user_id, transactions
    FROM order_docs
    WHERE transaction_id IS NULL
)
SELECT transaction_id, timestamp, user_id, coalesce(len(transactions), 0)::INTEGER AS line_count,
    coalesce(list_sum([line.shares FOR line IN transactions]), 0)::BIGINT AS volume
FROM passing
