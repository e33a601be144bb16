"""Data quality checks for delivered files, staged rows and output tables."""
