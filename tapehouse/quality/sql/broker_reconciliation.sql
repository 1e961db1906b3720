WITH reported AS (
    SELECT transaction_id, ticker, action, shares, price
    FROM (SELECT DISTINCT * FROM broker_lines WHERE transaction_id IS NOT NULL)
),
winners AS (
    SELECT transaction_id, first(doc_id ORDER BY received_at DESC, doc_id DESC) AS doc_id
    FROM order_docs
    GROUP BY ALL
),
stored AS (
    SELECT transaction_id, ticker, action, shares, price
    FROM lines
    WHERE doc_id IN (SELECT doc_id FROM winners)
),
paired AS (SELECT * FROM reported INTERSECT ALL SELECT * FROM stored),
counted AS (
    SELECT transaction_id, count(*) AS at_broker,
        (SELECT count(*) FROM stored WHERE transaction_id = reported.transaction_id) AS in_store,
        (SELECT count(*) FROM paired WHERE transaction_id = reported.transaction_id) AS pairs
    FROM reported
    GROUP BY transaction_id
)
SELECT transaction_id,
    CASE
        WHEN doc_id IS NULL THEN 'missing'
        WHEN at_broker = pairs AND in_store = pairs THEN 'matched'
        ELSE 'differs'
    END AS status,
    pairs AS matched_lines, at_broker - pairs AS broker_only, in_store - pairs AS store_only
FROM counted
LEFT JOIN winners USING (transaction_id)
