WITH liquid AS (
    SELECT ticker
    FROM company_info
    LEFT JOIN lines USING (ticker)
    GROUP BY ticker
    ORDER BY count(doc_id) DESC, ticker
    LIMIT 100
)
SELECT * FROM return_pairs
WHERE common_days >= 20
    AND ticker_a IN (SELECT ticker FROM liquid) AND ticker_b IN (SELECT ticker FROM liquid)
