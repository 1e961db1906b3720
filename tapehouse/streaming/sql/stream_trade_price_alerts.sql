SELECT doc_id, line_no, quote.ts AS feed_time, quote.price AS feed_price, ticker, trades.price
FROM trades
JOIN (SELECT DISTINCT * FROM feed WHERE price > 0 AND isfinite(price)) AS quote USING (ticker)
WHERE quote.ts <= trades.ts AND quote.ts > trades.ts - INTERVAL 1 HOUR
    AND 20 * abs(trades.units - quote.units) > quote.units
