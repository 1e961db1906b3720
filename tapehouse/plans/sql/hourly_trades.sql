SELECT datetime, ticker, volume::BIGINT AS volume,
    turnover / nullif(volume, 0) / 1e6 AS avg_stock_price, line_count
FROM edition_totals
WHERE edition = 'all'
