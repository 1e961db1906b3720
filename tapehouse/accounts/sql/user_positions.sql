WITH positions AS (
    SELECT user_id, ticker, sum(signed_shares)::BIGINT AS net_shares,
        -sum(signed_shares * units) AS cash
    FROM account_trades
    GROUP BY ALL
),
latest AS (
    SELECT ticker, arg_max(price, ts) AS last_price, arg_max(units, ts) AS units
    FROM quotes
    GROUP BY ALL
)
SELECT user_id, ticker, net_shares, cash / 1e6 AS net_cash, last_price,
    (cash + if(net_shares = 0, 0, net_shares * units)) / 1e6 AS profit
FROM positions
LEFT JOIN latest USING (ticker)
