SELECT datetime, cents / nullif(100 * tick_count, 0) AS market_index, tick_count
FROM index_hours
