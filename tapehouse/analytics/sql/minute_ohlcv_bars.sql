SELECT ticker, date_trunc('minute', ts) AS bar_start,
    first(price ORDER BY ts, doc_id, line_no) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, doc_id, line_no) AS close, sum(shares)::BIGINT AS volume,
    count(*) AS trade_count, sum(shares * price) / volume AS vwap
FROM trades
GROUP BY ticker, bar_start
