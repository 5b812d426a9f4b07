"""Marts, reports and quality checks, each a function from DataFrames to a DataFrame."""
