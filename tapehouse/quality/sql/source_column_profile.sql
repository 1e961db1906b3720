WITH cells(source, ts, column_name, text, number) AS (
    SELECT 'order_docs', ts, unnest(['transaction_id', 'user_id']),
        unnest([transaction_id, user_id]), NULL::DOUBLE
    FROM dated_orders
    UNION ALL
    SELECT 'order_lines', ts, unnest(['ticker', 'action', 'shares', 'price']),
        unnest([ticker, action, NULL, NULL]), unnest([NULL, NULL, shares, price])
    FROM lines
    UNION ALL
    SELECT 'stock_prices', timestamp, unnest(['ticker', 'price']), unnest([ticker, NULL]),
        unnest([NULL, price])
    FROM stock_prices
    UNION ALL
    SELECT 'market_index', timestamp, 'index_value', NULL, index_value FROM market_index
    UNION ALL
    SELECT 'company_info', NULL, unnest(['ticker', 'company_name']),
        unnest([ticker, company_name]), NULL
    FROM company_info
),
measured AS (
    SELECT source, column_name, text, number,
        if(source = 'company_info', 'all', coalesce(strftime(ts, '%Y-%m'), 'unknown')) AS month,
        coalesce(if(isfinite(number), number, NULL), length(text)) AS measure
    FROM cells
)
SELECT source, month, column_name, count(*) AS row_count, count(*) - count(measure) AS null_count,
    count(DISTINCT (text, number)) FILTER (measure NOTNULL) AS distinct_count,
    max(copies) AS top_count, min(measure) AS min_value, max(measure) AS max_value,
    avg(measure) AS mean_value
FROM (
    SELECT *, count(measure) OVER (PARTITION BY source, month, column_name, text, number) AS copies
    FROM measured
)
GROUP BY ALL
