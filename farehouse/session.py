"""Spark session settings that reduce per-job overhead without affecting plans or results."""

SETTINGS = {
    # A load generates more classes than the default codegen cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, executors query the driver for every class name they compile against.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, and the cast expressions make it long.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
