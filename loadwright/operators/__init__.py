"""DataFrame operators that stay correct and keep partitions balanced under heavy key skew."""
