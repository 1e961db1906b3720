SELECT sell.doc_id, sell.line_no, user_id, ticker, shares, count(*) AS mirror_count,
    min(abs(date_diff('second', buy.ts, sell.ts))) AS nearest_seconds
FROM (SELECT * FROM account_trades WHERE action = 'sell') AS sell
JOIN (SELECT * FROM account_trades WHERE action = 'buy') AS buy USING (user_id, ticker, shares)
WHERE abs(date_diff('second', buy.ts, sell.ts)) <= 300
GROUP BY ALL
