SELECT period AS month, ticker, company_name, avg_price, volume, market_index
FROM report_rows
WHERE edition = 'all' AND report = 'monthly'
