WITH deciding AS (
    SELECT * FROM changes
    WHERE effective_at >= TIMESTAMP '2024-09-01'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY effective_at DESC, change_id DESC) = 1
)
SELECT ticker, company_name, change_id,
    if(ticker IN (SELECT ticker FROM company_info), 'updated', 'inserted') AS status
FROM deciding
WHERE listed
UNION ALL
SELECT ticker, company_name, NULL, 'kept'
FROM company_info
WHERE ticker NOT IN (SELECT ticker FROM deciding)
