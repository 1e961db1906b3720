SELECT transaction_id, doc_id, user_id, timestamp,
    coalesce(len(transactions), 0)::INTEGER AS line_count,
    coalesce(list_sum([line.shares FOR line IN transactions]), 0)::BIGINT AS volume,
    count(*) OVER (PARTITION BY transaction_id) AS versions
FROM order_docs
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, doc_id DESC) = 1
