WITH documents AS (
    SELECT *, coalesce(list_sum([line.shares FOR line IN transactions]), 0)::BIGINT AS volume
    FROM order_docs
    WHERE transaction_id IS NOT NULL
)
SELECT doc_id, transaction_id, lag(doc_id) OVER versions AS previous_doc_id,
    (epoch_us(received_at) - epoch_us(lag(received_at) OVER versions)) / 1e6 AS seconds_later,
    timestamp IS DISTINCT FROM lag(timestamp) OVER versions AS time_changed,
    user_id IS DISTINCT FROM lag(user_id) OVER versions AS account_changed,
    transactions IS DISTINCT FROM lag(transactions) OVER versions AS lines_changed,
    volume - lag(volume) OVER versions AS volume_change
FROM documents
WINDOW versions AS (PARTITION BY transaction_id ORDER BY received_at, doc_id)
QUALIFY previous_doc_id IS NOT NULL
