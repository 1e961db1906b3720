WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT user_id, ticker, price,
        greatest(signed_shares, 0) AS bought, greatest(-signed_shares, 0) AS offered,
        row_number() OVER (PARTITION BY user_id, ticker ORDER BY ts, doc_id, line_no) AS step
    FROM account_trades
),
walk AS (
    SELECT user_id, ticker, 0::BIGINT AS step, 0::BIGINT AS held, 0::DOUBLE AS average,
        0::DOUBLE AS proceeds, 0::DOUBLE AS cost_of_sold, 0::BIGINT AS uncovered
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT trade.user_id, trade.ticker, trade.step, held + bought - least(offered, held),
        if(bought > 0, (held * average + bought * price) / (held + bought), average),
        proceeds + least(offered, held) * price, cost_of_sold + least(offered, held) * average,
        uncovered + offered - least(offered, held)
    FROM walk
    JOIN numbered AS trade
        ON trade.user_id = walk.user_id AND trade.ticker = walk.ticker
        AND trade.step = walk.step + 1
)
SELECT user_id, ticker, held AS held_shares, CASE WHEN held > 0 THEN average END AS average_cost,
    proceeds, cost_of_sold, uncovered AS uncovered_shares
FROM walk
QUALIFY step = max(step) OVER (PARTITION BY user_id, ticker)
