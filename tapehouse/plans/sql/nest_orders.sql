SELECT transaction_id, strftime(min(timestamp), '%Y-%m-%d %H:%M:%S') AS timestamp,
    min(user_id) AS user_id,
    list(
        {'ticker': ticker, 'action': action, 'shares': shares, 'price': price}
        ORDER BY line_no NULLS LAST, ticker NULLS LAST, action NULLS LAST,
            shares NULLS LAST, price NULLS LAST
    ) AS transactions
FROM (SELECT DISTINCT * FROM broker_lines WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
