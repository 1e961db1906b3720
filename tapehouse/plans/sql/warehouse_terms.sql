-- The warehouse's layers. n / d, rounded half away from zero, is written in integers as
-- sign(n) * sign(d) * ((2 * |n| + |d|) // (2 * |d|)).
-- An edition holds all orders, or only those received within their own day or month.
edition_totals AS (
    SELECT edition, date_trunc('hour', ts) AS datetime, ticker, sum(shares) AS volume,
        sum(shares * units) AS turnover, count(*) AS line_count,
        max(received_at) AS last_received_at
    FROM (SELECT *, unnest(['all', 'day', 'month']) AS edition FROM lines WHERE ts IS NOT NULL)
    WHERE edition = 'all'
        OR edition = 'day' AND received_at < ts::DATE + INTERVAL 1 DAY
        OR edition = 'month' AND received_at < date_trunc('month', ts) + INTERVAL 1 MONTH
    GROUP BY ALL
),
index_hours AS (
    SELECT date_trunc('hour', timestamp) AS datetime, count(index_value) AS tick_count,
        sum((index_value * 100)::BIGINT) AS cents
    FROM market_index
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
),
silver_editions AS (
    SELECT edition, datetime, ticker, company_name, last_received_at,
        coalesce(totals.volume, 0)::BIGINT AS volume,
        sign(turnover) * sign(totals.volume) * (
            (abs(turnover) + 5000 * abs(totals.volume)) // nullif(10000 * abs(totals.volume), 0)
        ) AS price_cents,
        sign(cents) * ((2 * abs(cents) + tick_count) // nullif(2 * tick_count, 0)) AS index_cents
    FROM edition_totals AS totals
    JOIN company_info USING (ticker)
    JOIN index_hours USING (datetime)
),
silver AS (
    SELECT datetime, ticker, company_name, price_cents / 100 AS avg_stock_price, volume,
        index_cents / 100 AS market_index, edition, last_received_at
    FROM silver_editions
),
report_rows AS (
    SELECT edition, report, period, ticker, company_name,
        sign(sum(price_cents)) * (
            (2 * abs(sum(price_cents)) + count(price_cents)) // nullif(2 * count(price_cents), 0)
        ) / 100 AS avg_price,
        sum(volume)::BIGINT AS volume,
        sign(sum(index_cents)) * (
            (2 * abs(sum(index_cents)) + count(index_cents)) // nullif(2 * count(index_cents), 0)
        ) / 100 AS market_index
    FROM (
        SELECT *,
            unnest(['hourly', 'daily', 'monthly', 'quarterly']) AS report,
            unnest([
                strftime(datetime, '%Y-%m-%d %H:00:00'),
                strftime(datetime, '%Y-%m-%d'),
                strftime(datetime, '%Y-%m'),
                CASE WHEN month(datetime) >= 10 THEN strftime(datetime, '%Y Q4') END
            ]) AS period
        FROM silver_editions
    )
    WHERE period IS NOT NULL
    GROUP BY ALL
)
