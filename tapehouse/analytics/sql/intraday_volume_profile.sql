SELECT ticker, sum(shares)::BIGINT AS volume, count(DISTINCT ts::DATE) AS active_days,
    sum(if(hour(ts) = 9, shares, 0)) / volume AS h09,
    sum(if(hour(ts) = 10, shares, 0)) / volume AS h10,
    sum(if(hour(ts) = 11, shares, 0)) / volume AS h11,
    sum(if(hour(ts) = 12, shares, 0)) / volume AS h12,
    sum(if(hour(ts) = 13, shares, 0)) / volume AS h13,
    sum(if(hour(ts) = 14, shares, 0)) / volume AS h14,
    sum(if(hour(ts) = 15, shares, 0)) / volume AS h15,
    sum(if(hour(ts) = 16, shares, 0)) / volume AS h16,
    sum(if(hour(ts) BETWEEN 9 AND 16, 0, shares)) / volume AS off_hours
FROM trades
GROUP BY ticker
