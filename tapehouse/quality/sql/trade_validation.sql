SELECT doc_id, line_no, ticker,
    CASE
        WHEN ts IS NULL THEN 'bad_time'
        WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
        WHEN ticker NOT IN (SELECT ticker FROM company_info) THEN 'unknown_ticker'
        WHEN coalesce(action, '') NOT IN ('buy', 'sell') THEN 'bad_action'
        WHEN coalesce(shares, 0) <= 0 THEN 'bad_shares'
        WHEN coalesce(price, 0) <= 0 OR NOT isfinite(price) THEN 'bad_price'
    END AS reason
FROM lines
WHERE reason IS NOT NULL
UNION ALL
SELECT doc_id, 0, NULL, 'no_lines' FROM order_docs WHERE coalesce(len(transactions), 0) = 0
