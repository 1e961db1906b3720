WITH documents AS (
    SELECT message_id, if(json_valid(payload), payload, 'null')::JSON AS item
    FROM (SELECT DISTINCT message_id, payload FROM order_feed)
),
messages AS (
    SELECT *, json_extract(item, '$.transactions[*]') AS elements,
        CASE
            WHEN json_type(item) <> 'OBJECT' THEN 'malformed'
            WHEN len(elements) > 0 THEN 'ok'
            ELSE 'no_lines'
        END AS status
    FROM documents
),
message_lines AS (
    SELECT *, unnest(elements) AS line, generate_subscripts(elements, 1)::INTEGER AS line_no
    FROM messages
    WHERE status = 'ok'
)
SELECT message_id, line_no, status,
    CASE WHEN regexp_full_match(item ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(item ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS timestamp,
    item ->> 'transaction_id' AS transaction_id, item ->> 'user_id' AS user_id,
    line ->> 'ticker' AS ticker, line ->> 'action' AS action,
    CASE WHEN json_type(line, 'shares') = 'DOUBLE'
        OR regexp_full_match(line ->> 'shares', '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(trunc((line ->> 'shares')::DOUBLE) AS INTEGER) END AS shares,
    CASE WHEN json_type(line, 'price') = 'DOUBLE'
        OR regexp_full_match(line ->> 'price', '[+-]?(\d+\.?\d*|\.\d+)')
        THEN (line ->> 'price')::DOUBLE END AS price
FROM message_lines
UNION ALL BY NAME
SELECT message_id, 0 AS line_no, status FROM messages WHERE status <> 'ok'
