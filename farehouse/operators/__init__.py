"""Reusable DataFrame transformations that take column names and work on any table."""
