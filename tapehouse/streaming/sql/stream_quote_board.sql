WITH marked AS (
    SELECT *, ts::DATE = (max(ts) OVER (PARTITION BY ticker))::DATE AS on_last_day FROM quotes
)
SELECT ticker, max(ts) AS last_time, arg_max(price, ts) AS last_price,
    arg_min(price, ts) FILTER (on_last_day) AS day_open,
    max(price) FILTER (on_last_day) AS day_high, min(price) FILTER (on_last_day) AS day_low,
    arg_max(price, ts) FILTER (NOT on_last_day) AS previous_close
FROM marked
GROUP BY ticker
