"""Skew-aware DataFrame operators that stay parallel when one key, date or value dominates the data."""
