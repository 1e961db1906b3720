WITH members AS (SELECT DISTINCT doc_id, ticker FROM lines JOIN company_info USING (ticker)),
counted AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS baskets FROM members)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS together,
    a.baskets AS count_a, b.baskets AS count_b,
    count(*) * (SELECT count(DISTINCT doc_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.doc_id = b.doc_id AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.baskets, b.baskets
HAVING together >= 3
