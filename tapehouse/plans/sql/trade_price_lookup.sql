SELECT doc_id, line_no, date_trunc('hour', lines.ts) AS datetime, lines.ticker, shares,
    lines.price, quotes.price AS feed_price, shares * quotes.price AS feed_value
FROM lines
LEFT JOIN quotes ON quotes.ticker = lines.ticker AND quotes.ts = date_trunc('hour', lines.ts)
