"""Row-level expression builders. They return Spark SQL strings so jobs and persisted views can share the same logic."""
