"""Models that impute values not yet fetched because of quota limits."""
