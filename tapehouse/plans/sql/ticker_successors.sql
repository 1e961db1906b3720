SELECT *, (SELECT count(*) FROM lines WHERE lines.ticker = successors.ticker) AS line_count
FROM successors
