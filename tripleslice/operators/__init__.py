"""Operators that map a triple DataFrame to another: filters, semi-joins, skew-safe joins, profiles, quality checks, change feeds."""
