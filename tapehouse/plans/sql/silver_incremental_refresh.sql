SELECT datetime, ticker, company_name, avg_stock_price, volume, market_index, last_received_at
FROM silver
WHERE edition = 'all'
