"""Statistical models for time series, repositories and the accounts that create them."""
