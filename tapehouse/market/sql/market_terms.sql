-- Terms that the other statements build on. A "units" column holds a price in whole millionths.
dated_orders AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM order_docs
),
lines AS (
    SELECT doc_id, received_at, transaction_id, user_id, ts, line_no::INTEGER AS line_no,
        line.ticker, line.action, line.shares, line.price,
        CASE WHEN isfinite(line.price) THEN round(line.price * 1e6)::HUGEINT END AS units
    FROM (
        SELECT *, unnest(transactions) AS line, generate_subscripts(transactions, 1) AS line_no
        FROM dated_orders
    )
),
trades AS (
    SELECT * FROM lines
    WHERE ts IS NOT NULL AND ticker IS NOT NULL AND shares > 0 AND price > 0 AND isfinite(price)
),
account_trades AS (
    SELECT *, if(action = 'buy', 1, -1) * shares::BIGINT AS signed_shares
    FROM trades
    WHERE user_id IS NOT NULL AND action IN ('buy', 'sell')
),
feed AS (
    SELECT timestamp AS ts, ticker, price,
        CASE WHEN isfinite(price) THEN round(price * 1e6)::HUGEINT END AS units
    FROM stock_prices
    WHERE timestamp IS NOT NULL
),
quotes AS (
    SELECT ticker, ts, max(price) AS price, max(units) AS units
    FROM feed
    WHERE ticker IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ALL
),
closes AS (
    SELECT *,
        lag(day) OVER days AS previous_day,
        close / lag(close) OVER days AS price_ratio,
        close / lag(close) OVER days - 1 AS daily_return
    FROM (
        SELECT ticker, ts::DATE AS day, arg_max(price, ts) AS close, arg_max(units, ts) AS units
        FROM quotes
        GROUP BY ALL
    )
    WINDOW days AS (PARTITION BY ticker ORDER BY day)
),
index_closes AS (
    SELECT timestamp::DATE AS day,
        first(index_value ORDER BY timestamp DESC, index_value DESC)::DOUBLE AS close
    FROM market_index
    WHERE timestamp IS NOT NULL AND index_value > 0
    GROUP BY ALL
),
closes_with_index AS (
    SELECT closes.*, today.close / earlier.close - 1 AS index_return
    FROM closes
    LEFT JOIN index_closes AS today ON today.day = closes.day
    LEFT JOIN index_closes AS earlier ON earlier.day = closes.previous_day
),
return_pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
        CASE WHEN min(a.daily_return) < max(a.daily_return)
            AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM closes AS a
    JOIN closes AS b ON a.day = b.day AND a.ticker < b.ticker
    WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
    GROUP BY ALL
),
trading_hours AS (
    SELECT datetime
    FROM (
        SELECT unnest(range(min(ts)::DATE, max(ts)::DATE + 1, INTERVAL 1 HOUR)) AS datetime
        FROM feed
    )
    WHERE hour(datetime) BETWEEN 9 AND 16 AND isodow(datetime) <= 5
        AND datetime::DATE NOT IN (SELECT holiday_date FROM market_holidays)
),
changes AS (
    SELECT DISTINCT *, change_type IN ('list', 'rename') AS listed
    FROM listing_changes
    WHERE ticker IS NOT NULL AND effective_at IS NOT NULL
        AND change_type IN ('list', 'rename', 'delist', 'move')
),
remaining_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY ticker, effective_at ORDER BY change_id DESC) = 1
),
successors AS (
    WITH RECURSIVE moves AS (
        SELECT ticker, new_ticker FROM changes
        WHERE change_type = 'move' AND new_ticker IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY ticker ORDER BY effective_at DESC, change_id DESC) = 1
    ),
    resolved AS (
        SELECT ticker, new_ticker AS final_ticker, 1 AS hops
        FROM moves
        WHERE new_ticker NOT IN (SELECT ticker FROM moves)
        UNION ALL
        SELECT moves.ticker, final_ticker, hops + 1
        FROM moves
        JOIN resolved ON moves.new_ticker = resolved.ticker
    )
    SELECT ticker, final_ticker, hops FROM moves LEFT JOIN resolved USING (ticker)
)
