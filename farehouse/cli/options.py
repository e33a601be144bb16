"""Argument definitions shared by the CLI commands."""

from datetime import date

from farehouse.cli.choices import DELIVERY_VIEWS, REPORTS, SCORES, STREAMS
from farehouse.plans.star import MODELS
from farehouse.queries import QUERIES
from farehouse.tables import TYPED_RIDES


def path(text: str) -> str:
    """Reject a blank path, such as one produced by an unset variable in a scheduler template."""
    if not text.strip():
        raise ValueError("blank path")
    return text


PATH_OPTION = {"required": True, "type": path}
DATE_OPTION = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
FLAG_OPTION = {"action": "store_true"}

OPTIONS = {
    "--warehouse": {
        **PATH_OPTION,
        "help": "folder that holds the landing, staging and target namespaces",
    },
    "--landing": {
        "type": path,
        "help": "landing folder, if it lies outside the warehouse",
    },
    "--staging": {"default": "staging", "help": "name of the staging namespace"},
    "--target": {
        "default": "core",
        "help": "name of the namespace of the typed table and the star",
    },
    "--catalog": {
        **FLAG_OPTION,
        "help": "also register the tables in the Hive metastore",
    },
    "--source": {**PATH_OPTION, "help": "delivered CSV file, or folder of them"},
    "--load-id": {
        "type": int,
        "help": "id of this run; a retry with the same id does not stage the rows again",
    },
    "--runs": {
        **PATH_OPTION,
        "help": "Parquet log of the scheduler's runs, with load_id and is_staged",
    },
    "--strict": {**FLAG_OPTION, "help": "fail on bad input instead of quarantining it"},
    "--refresh": {**FLAG_OPTION, "help": "drop the rows that were staged before"},
    "--keep-newer": {
        **FLAG_OPTION,
        "help": "never overwrite a stored booking with an older one",
    },
    "--models": {
        "nargs": "+",
        "choices": MODELS,
        "default": MODELS,
        "help": "tables to rebuild",
    },
    "--first-day": {**DATE_OPTION, "help": "first day to reload"},
    "--last-day": {**DATE_OPTION, "help": "last day to reload"},
    "--cutoff": {
        **DATE_OPTION,
        "help": "learn from the bookings before this day and score the others",
    },
    "--max-loads": {"type": int, "help": "stop after this many loads"},
    "--database": {
        **PATH_OPTION,
        "help": "connection string, or the absolute path of a SQLite file",
    },
    "--module": {
        "default": "psycopg",
        "help": "DB-API module that is installed on the executors",
    },
    "--table": {"default": TYPED_RIDES.name, "help": "name of the database table"},
    "--backup": {
        "nargs": "*",
        "required": True,
        "help": "Parquet of the typed table from before staging; may be none",
    },
    "--staged": {
        "type": path,
        "help": "Parquet folder of staged rows to follow instead of what stream-staging brings",
    },
    "--every": {
        "help": "interval between batches, such as '5 minutes'; by default, catch up and stop"
    },
    "--files-per-batch": {"type": int, "help": "largest number of files in a batch"},
    "--snapshot": {**PATH_OPTION, "help": "folder with one NAME.parquet per table"},
    "--output": {
        "type": path,
        "help": "new folder for the result as Parquet; by default the first rows are shown",
    },
    "load": {"type": int, "help": "id of the load"},
    "job": {"choices": list(STREAMS)},
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": "one of: %(choices)s",
    },
    "score": {"choices": list(SCORES)},
    "view": {"choices": list(DELIVERY_VIEWS)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

WAREHOUSE_OPTIONS = ("--warehouse", "--landing", "--staging", "--target", "--catalog")
