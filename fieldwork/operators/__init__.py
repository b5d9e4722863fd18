"""Reusable DataFrame operators: relational helpers, row order, neighbours,
linear models and weighted graphs."""
