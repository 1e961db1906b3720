SELECT ticker, day, close,
    CASE WHEN count(price_ratio) OVER recent = 20
        THEN stddev_samp(ln(price_ratio)) OVER recent * sqrt(252) END AS volatility,
    CASE WHEN count(*) OVER recent = 20
        THEN avg(close) OVER recent - 2 * stddev_pop(close) OVER recent END AS lower_band,
    CASE WHEN count(*) OVER recent = 20
        THEN avg(close) OVER recent + 2 * stddev_pop(close) OVER recent END AS upper_band
FROM closes
WINDOW recent AS (PARTITION BY ticker ORDER BY day ROWS 19 PRECEDING)
