WITH judged AS (
    SELECT *,
        CASE
            WHEN ts IS NULL THEN 'bad_time'
            WHEN ticker IS NULL OR ticker NOT IN (SELECT ticker FROM company_info)
                THEN 'unknown_ticker'
            WHEN date_trunc('hour', ts) NOT IN (SELECT datetime FROM index_hours)
                THEN 'no_index_hour'
            ELSE 'kept'
        END AS outcome
    FROM lines
)
SELECT coalesce(strftime(ts, '%Y-%m'), 'unknown') AS month, outcome, count(*) AS line_count,
    count(DISTINCT doc_id) AS order_count, count(DISTINCT ticker) AS ticker_count,
    coalesce(sum(shares), 0)::BIGINT AS volume
FROM judged
GROUP BY ALL
