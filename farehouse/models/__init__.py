"""Statistical models trained on and used to score the typed table."""
