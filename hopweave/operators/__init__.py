"""Skew-resistant relational operators that keep partitions balanced when a hot key holds a large share of the rows."""
