SELECT ticker, day, close, previous_day, daily_return, index_return,
    daily_return - index_return AS excess_return
FROM closes_with_index
