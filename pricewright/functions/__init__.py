"""Column expressions for missing values, dates, array statistics, error metrics and intervals."""
