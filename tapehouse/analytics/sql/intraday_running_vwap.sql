SELECT doc_id, line_no, ticker, ts AS timestamp, price,
    (sum(shares) OVER so_far)::BIGINT AS running_volume,
    sum(shares * price) OVER so_far / running_volume AS running_vwap
FROM trades
WINDOW so_far AS (PARTITION BY ticker, ts::DATE ORDER BY ts, doc_id, line_no)
