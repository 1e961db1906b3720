SELECT datetime, ticker, company_name, avg_stock_price, volume, market_index
FROM silver
WHERE edition = 'all'
