"""Profiling operators that take DataFrames and return a DataFrame without writing any tables."""
