SELECT datetime, ticker, company_name, avg_stock_price, volume, market_index,
    datetime::DATE BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' AS backfilled
FROM silver
WHERE edition = if(backfilled, 'all', 'day')
