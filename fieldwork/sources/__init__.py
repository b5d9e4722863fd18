"""Readers for the input tables and for raw deliveries (CSV, JSON lines, JDBC)."""
