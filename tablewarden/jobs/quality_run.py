"""End-to-end pipeline for one project: generate testcases, plan, scan and publish."""

import logging
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import as_utc, timestamp_literal
from tablewarden.jobs.generation import generate
from tablewarden.jobs.planning import PlanStore
from tablewarden.jobs.publishing import DeliveryLog, publish
from tablewarden.jobs.scanning import scan_and_report
from tablewarden.model import CONTROL_SCHEMAS
from tablewarden.plans.declared import DeclaredModels
from tablewarden.plans.selection import REFUSED, active_testcases, fallback_status
from tablewarden.session import run_in_parallel
from tablewarden.sources import files
from tablewarden.sources.control import ControlStore
from tablewarden.sources.inputs import Warehouse
from tablewarden.sources.scratch import scratch_scope
from tablewarden.sources.stored import StoredTable

log = logging.getLogger(__name__)


class Stage(Enum):
    GENERATE = "generate"
    SCAN = "scan"
    PUBLISH = "publish"


class LegacyFallbackDisabledError(RuntimeError):
    """Raised when a project has only unversioned testcases and the legacy fallback is disabled."""


@dataclass(frozen=True)
class QualityRun:
    """A data quality run for one project and run time, with its state persisted in `store`.

    Each run keeps its plan, report and logs in its own folder, so it never publishes another
    run's report. Each stage is idempotent and writes a completion marker; a restarted run resumes
    after the last completed stage.
    """

    project: str
    run_time: datetime
    store: ControlStore
    manifests: DataFrame
    declared_tables: DataFrame
    warehouse: Warehouse
    warehouse_columns: DataFrame
    allow_legacy: bool = True
    both_directions: bool = True

    @property
    def folder(self) -> str:
        encoded_project = quote(self.project, safe="")
        return f"{self.store.path}/runs/{as_utc(self.run_time):%Y%m%dT%H%M%S.%f}-{encoded_project}"

    @property
    def unmatched(self) -> StoredTable:
        """The rule targets that match no declared column."""
        return StoredTable(self.store.spark, f"{self.folder}/unmatched_rule_targets")

    @property
    def plan(self) -> PlanStore:
        return PlanStore(self.store.spark, self.folder)

    @property
    def report(self) -> StoredTable:
        schema = CONTROL_SCHEMAS["scan_reports"]
        return StoredTable(self.store.spark, f"{self.folder}/scan_report", schema)

    def execute(
        self, stop_after: Stage = Stage.PUBLISH, redo: bool = False
    ) -> DataFrame:
        """Run the pending stages up to and including `stop_after`, and return `results()`.

        If `redo` is set, start a new attempt from the first stage, for example after the tables
        were repaired. Its results replace those of the previous attempt.
        """
        spark = self.store.spark
        attempts = files.list_folder(spark, f"{self.folder}/attempts")
        attempt_id = (
            f"{len(attempts) + 1:06d}" if redo or not attempts else attempts[-1]
        )
        marker_folder = f"{self.folder}/attempts/{attempt_id}"
        files.make_folder(spark, marker_folder)
        for stage, run_stage in zip(Stage, (self._generate, self._scan, self._publish)):
            marker_path = f"{marker_folder}/{stage.value}.done"
            if not files.exists(spark, marker_path):
                log.info("Project %s: %s", self.project, stage.value)
                with scratch_scope(spark):
                    run_stage()
                files.create_text(spark, marker_path, "")
            if stage is stop_after:
                break
        return self.results()

    def results(self) -> DataFrame:
        """Return the history rows with this run's execution time, across all projects."""
        day_results = self.store.history.read(
            [as_utc(self.run_time).date().isoformat()]
        )
        return day_results.filter(
            F.col("res_date_execution") == timestamp_literal(self.run_time)
        )

    def checked(self) -> DataFrame:
        """Return this run's planned checks joined to their stored results."""
        return self.plan.checks().join(
            self.results(), F.col("tst_idf") == F.col("res_id_testcase")
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("project_name") == self.project)

    def _generate(self) -> None:
        store = self.store
        models = DeclaredModels(
            self._own(self.manifests),
            self._own(self.declared_tables),
            self.both_directions,
        )
        run_in_parallel(
            store.spark,
            lambda: generate(store, models, self.run_time, self.unmatched),
            store.history.create,
        )

    def _scan(self) -> None:
        store = self.store
        selection_args = (
            self._own(self.manifests),
            store.versions.read(),
            store.testcases.read(),
            store.metrics.read(),
            as_utc(self.run_time).date(),
        )
        if not self.allow_legacy:
            if (
                not fallback_status(*selection_args)
                .filter(F.col("status") == REFUSED)
                .isEmpty()
            ):
                raise LegacyFallbackDisabledError(
                    f"Project {self.project} has no versioned testcases"
                )
        plan = self.plan
        plan.build(active_testcases(*selection_args, allow_legacy=self.allow_legacy))
        scan_and_report(
            plan.checks(),
            self.warehouse,
            self.warehouse_columns,
            self.report,
            self.project,
            self.run_time,
        )

    def _publish(self) -> None:
        publish(
            self.report.read(),
            self.store.history,
            DeliveryLog(self.store.spark, self.folder),
        )
