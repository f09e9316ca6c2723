"""Batch analytics: transformations from sportsbook tables to DataFrames."""
