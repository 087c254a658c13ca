"""Streaming jobs that publish scan reports and raise alerts on check results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewarden.jobs.publishing import DeliveryLog
from tablewarden.model import CONTROL_SCHEMAS, KO, RESULT_COLUMNS, RESULT_KEY
from tablewarden.operators.history import (
    OUTCOME,
    TESTCASE,
    TIME,
    VALUE,
    alerts,
    judged,
    get_first_incident_failures,
)
from tablewarden.operators.relational import first_per_key
from tablewarden.operators.reports import report_entries, winning_results
from tablewarden.operators.skew import join_lookup
from tablewarden.session import run_in_parallel
from tablewarden.sources.scratch import materialize, materialize_measured
from tablewarden.sources.sizes import repartition_for_parallelism
from tablewarden.sources.stored import StoredTable
from tablewarden.streaming.changes import REMOVED, ChangeLog
from tablewarden.streaming.runner import start_stream

_RESULT_SCHEMA = CONTROL_SCHEMAS["result_history"]
_ALERT_SCHEMA = f"""
    {TESTCASE} string, raised_at timestamp_ntz, raised_value double, cleared_at timestamp_ntz
"""
_ALERT_KEY = [TESTCASE, "raised_at"]
_STATE_SCHEMA = f"""
    {TESTCASE} string, latest timestamp_ntz,
    open_failures array<struct<{TIME}: timestamp_ntz, {VALUE}: double>>
"""


class ReportPublisher:
    """Upserts the results of incoming scan reports into `history`.

    `winners` tracks the source report of each result, so a report processed out of order can't
    overwrite results from a more recently received one.
    """

    def __init__(self, spark: SparkSession, folder: str, history: StoredTable):
        self.spark = spark
        self._folder = folder
        self.history = history
        self.log = DeliveryLog(spark, folder)
        self.winners = StoredTable(
            spark,
            f"{folder}/winning_results",
            f"{_RESULT_SCHEMA}, report_id bigint, received_at timestamp_ntz",
            partition=F.to_date(TIME),
        )

    def start(self, reports: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(reports, self._folder, self._store, interval)

    def published(self) -> DataFrame:
        """Return the history rows that came from a report, with their source `report_id`."""
        sources = self.winners.read().select(*RESULT_KEY, "report_id")
        return self.history.read(self.winners.partitions()).join(sources, RESULT_KEY)

    def _store(self, reports: DataFrame, _: int) -> None:
        entries = materialize(
            report_entries(repartition_for_parallelism(reports, "report_id"))
        )
        results = materialize(winning_results(entries))
        if self.winners.version:
            results = materialize(self._not_overtaken(results))
        run_in_parallel(
            self.spark,
            lambda: self.history.upsert(results, RESULT_KEY),
            lambda: self.winners.upsert(results, RESULT_KEY),
            lambda: self.log.record(entries),
        )

    def _not_overtaken(self, results: DataFrame) -> DataFrame:
        arrival_order = F.struct("received_at", "report_id")
        existing = self.winners.read(self.winners.partitions_of(results))
        return (
            results.join(
                existing.select(*RESULT_KEY, arrival_order.alias("held")),
                RESULT_KEY,
                "left",
            )
            .filter(F.col("held").isNull() | (arrival_order >= F.col("held")))
            .drop("held")
        )


class FailureAlerts:
    """Maintains alerts in `table` for checks with `streak` consecutive failures.

    The state per testcase is its latest timestamp and the first few failures of its open incident,
    so in-order results need no history lookup. A late result can add, move or retract any alert
    for its testcase, and is the only reason to read that testcase's bucket of the result log. Each
    batch writes only the testcases it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, streak: int, log_buckets: int = 16
    ):
        self.spark = spark
        self._folder = folder
        self._streak = streak
        self._log = StoredTable(
            spark,
            f"{folder}/result_log",
            f"{_RESULT_SCHEMA}, batch_id bigint",
            partition=F.pmod(F.xxhash64(TESTCASE), F.lit(log_buckets)),
        )
        self._state = ChangeLog(spark, f"{folder}/testcase_state", [TESTCASE])
        self._state.declare(_STATE_SCHEMA)
        self.table = ChangeLog(spark, f"{folder}/alerts", _ALERT_KEY)
        self.table.declare(_ALERT_SCHEMA)

    def start(self, results: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. `results` are history rows, unique by testcase and time per batch."""
        return start_stream(judged(results), self._folder, self._store, interval)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. State is committed last, so a retry starts from the same state."""
        if self._state.has_batch(batch_id):
            return
        (testcases, metrics), _ = run_in_parallel(
            self.spark,
            lambda: materialize_measured(
                self._touched(batch), late=F.count_if("is_late")
            ),
            lambda: self._log.append(
                batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
            ),
        )
        late_testcases = (
            testcases.filter("is_late").select(TESTCASE) if metrics["late"] else None
        )
        failures = materialize(
            get_first_incident_failures(
                self._replayed(batch, testcases, late_testcases), self._streak
            )
        )
        self.table.record(
            self._changes(alerts(failures, self._streak), late_testcases), batch_id
        )
        open_incidents = failures.filter(F.col("resolved_at").isNull()).groupBy(
            TESTCASE
        )
        open_incidents = open_incidents.agg(
            F.collect_list(F.struct(TIME, VALUE)).alias("open_failures")
        )
        states = testcases.select(TESTCASE, "latest").join(
            open_incidents, TESTCASE, "left"
        )
        self._state.record(states, batch_id)

    def _touched(self, batch: DataFrame) -> DataFrame:
        """Return the batch's testcases with their state, flagging those with late results."""
        time_ranges = batch.groupBy(TESTCASE).agg(
            F.min(TIME).alias("first"), F.max(TIME).alias("last")
        )
        return time_ranges.join(
            self._state.read(only=time_ranges.select(TESTCASE)), TESTCASE, "left"
        ).select(
            TESTCASE,
            F.greatest("latest", "last").alias("latest"),
            "open_failures",
            (F.col("first") <= F.col("latest")).alias("is_late"),
        )

    def _replayed(
        self, batch: DataFrame, testcases: DataFrame, late_testcases: DataFrame | None
    ) -> DataFrame:
        """Return the new results plus open failures, or the full history for late testcases."""
        open_failures = testcases.select(
            TESTCASE, F.inline("open_failures"), F.lit(KO).alias(OUTCOME)
        )
        results = batch.select(*RESULT_COLUMNS).unionByName(open_failures)
        if late_testcases is None:
            return results
        history = self._log.read(self._log.partitions_of(late_testcases))
        history = join_lookup(history, late_testcases, [TESTCASE], "left_semi")
        deduplicated = first_per_key(history, RESULT_KEY, [F.desc("batch_id")]).drop(
            "batch_id"
        )
        return join_lookup(
            results, late_testcases, [TESTCASE], "left_anti"
        ).unionByName(deduplicated)

    def _changes(
        self, new_alerts: DataFrame, late_testcases: DataFrame | None
    ) -> DataFrame:
        """Return the alerts to record: for late testcases, only changed alerts and tombstones."""
        if late_testcases is None:
            return new_alerts
        existing = self.table.read(only=late_testcases)
        tombstones = existing.join(new_alerts, _ALERT_KEY, "left_anti").withColumn(
            REMOVED, F.lit(True)
        )
        return (
            new_alerts.subtract(existing)
            .withColumn(REMOVED, F.lit(False))
            .unionByName(tombstones)
        )
