"""Generic table operators: each takes DataFrames and returns a DataFrame, with no film-specific logic."""
