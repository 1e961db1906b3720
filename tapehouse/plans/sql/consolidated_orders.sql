WITH messages AS (
    SELECT DISTINCT message_id, received_at, if(json_valid(payload), payload, 'null')::JSON AS item
    FROM order_feed
),
files AS (
    SELECT file_id, json_extract(document, '$[*]') AS items
    FROM (SELECT *, if(json_valid(content), content, 'null')::JSON AS document FROM order_files)
    WHERE list_has_all(['OBJECT'], json_type(document, '$[*]'))
),
json_orders AS (
    SELECT 'feed' AS channel, [2, epoch_us(received_at), message_id] AS precedence, item
    FROM messages
    WHERE json_type(item) = 'OBJECT'
    UNION ALL
    SELECT 'file', [1, file_id, generate_subscripts(items, 1)], unnest(items) FROM files
),
offered AS (
    SELECT transaction_id, 'store' AS channel, timestamp, user_id,
        len(transactions) AS line_count, [3, epoch_us(received_at), doc_id] AS precedence
    FROM order_docs
    UNION ALL
    SELECT item ->> 'transaction_id', channel, item ->> 'timestamp', item ->> 'user_id',
        len(json_extract(item, '$.transactions[*]')), precedence
    FROM json_orders
    UNION ALL
    SELECT transaction_id, 'broker', strftime(min(timestamp), '%Y-%m-%d %H:%M:%S'), min(user_id),
        count(*), [0]
    FROM (SELECT DISTINCT * FROM broker_lines WHERE transaction_id IS NOT NULL)
    GROUP BY transaction_id
)
SELECT transaction_id, channel, timestamp, user_id, coalesce(line_count, 0)::INTEGER AS line_count,
    if(transaction_id IS NULL, 1, count(*) OVER same_order) AS versions
FROM offered
WINDOW same_order AS (PARTITION BY transaction_id)
QUALIFY transaction_id IS NULL OR precedence = max(precedence) OVER same_order
