"""Column functions: dates, nested records, test distributions."""
