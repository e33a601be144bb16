"""Extract the load id and file name from a path in a delivery directory.

A delivery directory contains CSV files at any depth. Two kinds of partition directory are recognised:

* ``load_id=14/`` contains the files fetched by load 14;
* ``file_name=rides.csv/`` contains one file split into parts, each of which starts with the header.
"""

EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _extract_partition_value(path: str, key: str) -> str:
    value = f"substring_index(substring_index({path}, '/{key}=', -1), '/', 1)"
    return f"CASE WHEN contains({path}, '/{key}=') THEN {value} END"


def _percent_decode(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"


def extract_file_metadata(path: str) -> tuple[str, str]:
    """Extract ``load_id`` (null outside a load partition) and ``file_name`` from the URI of a file or part file."""
    # Partition values are percent-encoded twice: once for the directory name and again for the URI.
    partition_value = _percent_decode(
        f"replace({_extract_partition_value(path, 'file_name')}, '{EMPTY_PARTITION_VALUE}', '')"
    )
    file_name = _percent_decode(
        f"coalesce({partition_value}, substring_index({path}, '/', -1))"
    )
    return (
        f"bigint({_extract_partition_value(path, 'load_id')}) AS load_id",
        f"{file_name} AS file_name",
    )
