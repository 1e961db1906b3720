WITH days AS (
    SELECT day::DATE AS day, row_number() OVER (ORDER BY day)::INTEGER AS trading_day_no
    FROM generate_series(DATE '2024-10-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar(day)
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
)
SELECT doc_id, ts AS timestamp, transaction_id, user_id, trading_day_no
FROM dated_orders
JOIN days ON day = ts::DATE
WHERE hour(ts) BETWEEN 9 AND 16
