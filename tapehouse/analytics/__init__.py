"""Market analytics built on order data and the price feed."""
