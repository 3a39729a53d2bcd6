"""Statistical models fitted to the price table."""
