"""Jobs grouped by domain. They take DataFrames or locations, and return rows or write tables."""
