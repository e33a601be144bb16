"""Read-only reports on the typed table and the star schema."""
