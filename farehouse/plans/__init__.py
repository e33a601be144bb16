"""Batch jobs that write to the landing zone, staging, the typed table and the star schema."""
