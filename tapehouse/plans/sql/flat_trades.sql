SELECT doc_id, line_no, ts AS timestamp, ticker, shares, price FROM lines
