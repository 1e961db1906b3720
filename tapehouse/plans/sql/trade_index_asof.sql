WITH ticks AS (
    SELECT timestamp AS tick_time, max(index_value)::DOUBLE AS tick_value
    FROM market_index
    WHERE timestamp IS NOT NULL AND index_value IS NOT NULL
    GROUP BY ALL
)
SELECT doc_id, line_no, ticker, ts AS timestamp,
    CASE WHEN tick_time >= ts - INTERVAL 1 HOUR THEN tick_time END AS index_time,
    CASE WHEN tick_time >= ts - INTERVAL 1 HOUR THEN tick_value END AS index_value
FROM trades
ASOF LEFT JOIN ticks ON ts >= tick_time
