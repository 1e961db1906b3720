WITH highs AS (SELECT *, max(units) OVER (PARTITION BY ticker ORDER BY ts) AS high FROM quotes),
troughs AS (
    SELECT ticker, high, (high - units) / high AS max_drawdown,
        CASE WHEN units < high THEN ts END AS trough_time
    FROM highs
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY units * 1e22::HUGEINT // high, ts) = 1
)
SELECT ticker, max_drawdown,
    min(ts) FILTER (units = high AND ts < trough_time) AS peak_time,
    trough_time,
    min(ts) FILTER (units >= high AND ts > trough_time) AS recovery_time
FROM troughs
JOIN quotes USING (ticker)
GROUP BY ALL
