"""General-purpose distributed DataFrame operators that are robust to data skew."""
