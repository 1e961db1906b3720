WITH stored AS (
    SELECT 'order_docs' AS source, ts, coalesce(len(transactions), 0) AS elements FROM dated_orders
    UNION ALL SELECT 'market_index', timestamp, NULL FROM market_index
    UNION ALL SELECT 'stock_prices', timestamp, NULL FROM stock_prices
    UNION ALL SELECT 'company_info', NULL, NULL FROM company_info
)
SELECT source,
    if(source = 'company_info', 'all', coalesce(strftime(ts, '%Y-%m'), 'unknown')) AS month,
    count(*) AS row_count, sum(elements)::BIGINT AS line_count,
    min(ts) AS first_time, max(ts) AS last_time
FROM stored
GROUP BY ALL
