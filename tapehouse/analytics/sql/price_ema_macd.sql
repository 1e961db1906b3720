WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ticker, ts, price, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS step
    FROM quotes
),
walk AS (
    SELECT ticker, ts, price, step, price AS ema12, price AS ema26, 0::DOUBLE AS signal
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT quote.ticker, quote.ts, quote.price, quote.step,
        ema12 + (quote.price - ema12) * 2 / 13 AS fast,
        ema26 + (quote.price - ema26) * 2 / 27 AS slow,
        signal + (fast - slow - signal) * 2 / 10
    FROM walk
    JOIN numbered AS quote ON quote.ticker = walk.ticker AND quote.step = walk.step + 1
)
SELECT ticker, ts AS timestamp, price, ema12, ema26, ema12 - ema26 AS macd, signal FROM walk
