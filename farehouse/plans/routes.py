"""The two end-to-end pipelines from source files to target tables. Each stops at the first failed step."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Row, SparkSession

from farehouse.parallel import run_concurrently
from farehouse.plans.landing import land_source, read_landed, read_rejected
from farehouse.plans.quarantine import unreadable_rows
from farehouse.plans.staging import stage_rows
from farehouse.plans.star import MODELS, write_models
from farehouse.plans.typed import upsert_rides
from farehouse.quality.star import validate_star
from farehouse.sources.files import require_path
from farehouse.sources.namespace import Namespace
from farehouse.tables import STAGED_RIDES, UNREADABLE_ROWS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The landing, staging and target namespaces used by a pipeline."""

    landing: Namespace
    staging: Namespace
    target: Namespace

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        staging: str = "staging",
        target: str = "core",
        in_catalog: bool = False,
        landing: str | None = None,
    ) -> "Warehouse":
        """Return a warehouse with its namespaces in subdirectories of ``root``. ``landing`` overrides the landing path.

        ``in_catalog`` also makes ``staging`` and ``target`` catalog schemas.
        """
        root = require_path(root, "warehouse")
        namespaces = (
            Namespace(spark, f"{root}/{name}", name if in_catalog else None)
            for name in (staging, target)
        )
        return cls(
            Namespace(spark, f"{root}/landing" if landing is None else landing),
            *namespaces,
        )


@dataclass(frozen=True)
class RunReport:
    """Summary of a pipeline run. ``fetched`` is False if the run fell back on previously landed files."""

    load_id: int
    fetched: bool
    column_count: int
    tests: tuple[Row, ...] = ()

    @property
    def passed(self) -> bool:
        """False if any data test failed."""
        return all(test.passed for test in self.tests)


def ingest(
    source: str, warehouse: Warehouse, load_id: int | None = None, strict: bool = False
) -> RunReport:
    """Land the source, then append the landed rows and rejected records to staging as one load.

    Staging validates every landed header and record, and writes nothing if any is corrupt.
    Pass a ``load_id`` to make the run idempotent, so a retry does not stage the rows again.
    """
    landing = warehouse.landing
    fetched = land_source(source, landing, strict)
    landed_df = read_landed(landing)
    load_id = stage_rows(
        landed_df, warehouse.staging, load_id, refused=read_rejected(landing)
    )
    log.info(
        "load %d is staged, from files of %d columns", load_id, len(landed_df.columns)
    )
    return RunReport(load_id, fetched, len(landed_df.columns))


def load_typed_table(
    source: str, warehouse: Warehouse, load_id: int | None = None, strict: bool = False
) -> RunReport:
    """Ingest the source, then upsert the latest version of every staged booking into the typed table."""
    report = ingest(source, warehouse, load_id, strict)
    upsert_rides(warehouse.staging.read(STAGED_RIDES), warehouse.target, strict=strict)
    return report


def load_star(
    source: str,
    warehouse: Warehouse,
    load_id: int | None = None,
    strict: bool = False,
    models: Collection[str] = MODELS,
) -> RunReport:
    """Ingest the source, rebuild the selected star schema models from all staged rows, then run the data tests.

    Failed tests mark the report as failed but do not roll back the tables; ``publish_star`` tests before publishing.
    """
    report = ingest(source, warehouse, load_id, strict)
    staged_df = warehouse.staging.read(STAGED_RIDES)
    target = warehouse.target
    rejected_df = unreadable_rows(staged_df, strict)
    with target.change() as change:
        run_concurrently(
            target.spark,
            lambda: write_models(staged_df, change, models),
            lambda: change.replace(UNREADABLE_ROWS, rejected_df),
        )
    report = replace(report, tests=tuple(validate_star(target).collect()))
    if not report.passed:
        failed_count = sum(not test.passed for test in report.tests)
        log.warning(
            "load %d failed %d of %d data tests",
            report.load_id,
            failed_count,
            len(report.tests),
        )
    return report
