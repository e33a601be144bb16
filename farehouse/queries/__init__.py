"""Job registry. Each job is a function of ``(spark, data_dir)`` that runs on a snapshot and returns its result.

Jobs write only to a scratch namespace, so the snapshot is never modified. Each module has a ``*_sql.py`` reference
implementation in DuckDB SQL that shares the data dictionary with the Spark code. The tests compare the two
implementations and validate the dictionary itself against hand-computed results.
"""

import inspect

from farehouse.queries import checks, ingest, orders, star, streams, upkeep

QUERIES = {
    name: function
    for module in (ingest, star, checks, orders, streams, upkeep)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
