"""DataFrame-in, DataFrame-out operators for visit analytics and forecasting."""
