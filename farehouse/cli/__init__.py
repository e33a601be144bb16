"""Load ride bookings into a typed table and a star schema. Exits with 1 if a step or a data test fails."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.cli.commands import COMMANDS
from farehouse.cli.options import OPTIONS
from farehouse.errors import JobError
from farehouse.session import SETTINGS

log = logging.getLogger("farehouse")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("farehouse", description=__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler, catalog=False)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = (
        SparkSession.builder.appName("farehouse")
        .config(map=SETTINGS)
        .config("spark.ui.enabled", args.spark_ui)
    )
    spark = (builder.enableHiveSupport() if args.catalog else builder).getOrCreate()
    try:
        args.run(spark, args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
