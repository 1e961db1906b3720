WITH grid AS (SELECT datetime, row_number() OVER (ORDER BY datetime) AS hour_no FROM index_hours),
traded AS (
    SELECT ticker, hour_no, sum(shares)::BIGINT AS volume, sum(shares * price) / volume AS price
    FROM trades
    JOIN grid ON datetime = date_trunc('hour', ts)
    GROUP BY ticker, hour_no
),
slots AS (
    SELECT ticker, unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no
    FROM traded
    GROUP BY ticker
)
SELECT slots.ticker, datetime, price, if(slots.hour_no = traded.hour_no, volume, 0) AS volume,
    slots.hour_no - traded.hour_no AS stale_hours
FROM slots
JOIN grid ON grid.hour_no = slots.hour_no
ASOF JOIN traded ON slots.ticker = traded.ticker AND slots.hour_no >= traded.hour_no
