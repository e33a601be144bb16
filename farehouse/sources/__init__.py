"""Data sources and sinks: CSV files, Parquet tables, the catalog and a serving database."""
