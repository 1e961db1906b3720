WITH documents AS (
    SELECT file_id, if(json_valid(content), content, 'null')::JSON AS document FROM order_files
),
files AS (
    SELECT *, json_type(document) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(document, '$[*]')) AS accepted
    FROM documents
),
file_orders AS (
    SELECT file_id, unnest(json_extract(document, '$[*]')) AS item FROM files WHERE accepted
),
texts AS (
    SELECT file_id, line ->> 'shares' AS shares, line ->> 'price' AS price,
        json_type(line, 'shares') = 'DOUBLE' AS plain_shares,
        json_type(line, 'price') = 'DOUBLE' AS plain_price
    FROM (SELECT file_id, unnest(json_extract(item, '$.transactions[*]')) AS line FROM file_orders)
),
numbers AS (
    SELECT file_id,
        CASE WHEN plain_shares OR regexp_full_match(shares, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(trunc(shares::DOUBLE) AS INTEGER) END AS shares,
        CASE WHEN plain_price OR regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN round(price::DOUBLE * 1e6)::HUGEINT END AS units
    FROM texts
),
order_totals AS (
    SELECT file_id, count(*) AS order_count,
        count(try_strptime(item ->> 'timestamp', '%Y-%m-%d %H:%M:%S')) FILTER (
            regexp_full_match(item ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        ) AS timed_orders
    FROM file_orders
    GROUP BY ALL
),
line_totals AS (
    SELECT file_id, count(*) AS line_count, sum(shares) AS volume,
        sum(shares * units) / 1e6 AS turnover
    FROM numbers
    GROUP BY ALL
)
SELECT file_id, accepted, coalesce(order_count, 0) AS order_count,
    coalesce(timed_orders, 0) AS timed_orders, coalesce(line_count, 0) AS line_count,
    coalesce(volume, 0)::BIGINT AS volume, coalesce(turnover, 0) AS turnover
FROM files
LEFT JOIN order_totals USING (file_id)
LEFT JOIN line_totals USING (file_id)
