"""Generic DataFrame operations that stay parallel under key skew."""
