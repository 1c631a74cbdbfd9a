"""Readers that load tables, raw CSV files and text lines into typed DataFrames."""
