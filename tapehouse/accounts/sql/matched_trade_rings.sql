WITH RECURSIVE links AS MATERIALIZED (
    SELECT own.user_id, other.user_id AS partner
    FROM account_trades AS own
    JOIN account_trades AS other USING (ts, ticker, shares, price)
    WHERE own.user_id <> other.user_id AND own.action <> other.action
    GROUP BY ALL
    HAVING count(DISTINCT ts) >= 2
),
reachable AS (
    SELECT user_id, user_id AS member FROM links
    UNION
    SELECT reachable.user_id, partner FROM reachable JOIN links ON links.user_id = member
)
SELECT user_id, min(member) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE links.user_id = reachable.user_id) AS partners
FROM reachable
GROUP BY user_id
