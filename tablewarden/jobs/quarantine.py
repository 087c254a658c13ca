"""Quarantine invalid rows and failed daily loads before they reach downstream tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.model import KO, OK
from tablewarden.operators.evidence import compute_defect_rates
from tablewarden.operators.faults import REASONS, propagate_rejections
from tablewarden.operators.relational import union_all
from tablewarden.session import run_in_parallel
from tablewarden.sources.scratch import materialize
from tablewarden.sources.stored import StoredTable


class RoutedTable(StoredTable):
    """A table partitioned into accepted and quarantined rows based on `reasons`.

    Both partitions are written in a single pass, without a shuffle, and committed atomically, so
    every row is always in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        status = F.when(F.col(REASONS).isNull(), "accepted").otherwise("quarantined")
        super().__init__(spark, path, partition=status, rebalance=False)

    def accepted(self) -> DataFrame:
        return self.read(["accepted"]).drop(REASONS)

    def quarantined(self) -> DataFrame:
        return self.read(["quarantined"])


@dataclass(frozen=True)
class ForeignKeyLink:
    """A child table whose `column` references `parent_column` of the previous table in a chain."""

    name: str
    rows: DataFrame
    key: Sequence[str]
    column: str
    parent_column: str


def cascade(root: DataFrame, chain: Sequence[ForeignKeyLink], output: str) -> DataFrame:
    """Write each table in the chain so that accepted rows reference only accepted parent rows.

    All rows of `root` are treated as accepted. Returns row counts by table and status.
    """
    parent = root.withColumn(REASONS, F.lit(None).cast("string"))
    statuses = []
    for link in chain:
        table = RoutedTable(root.sparkSession, f"{output}/{link.name}")
        table.replace(
            propagate_rejections(
                link.rows, link.key, link.column, parent, link.parent_column
            )
        )
        parent = table.read()
        statuses.append(parent.select(F.lit(link.name).alias("table_name"), REASONS))
    status = F.coalesce(REASONS, F.lit("kept")).alias("status")
    return (
        union_all(statuses)
        .groupBy("table_name", status)
        .agg(F.count("*").alias("row_count"))
    )


class LoadQualityGate:
    """Publishes each daily load in full, or holds it if its defect rate exceeds the threshold."""

    def __init__(self, spark: SparkSession, folder: str, load_time_col: str):
        self.spark = spark
        self._day = F.to_date(load_time_col)
        self.published = StoredTable(spark, f"{folder}/published", partition=self._day)
        self.held = StoredTable(spark, f"{folder}/held", partition=self._day)
        self.verdicts = StoredTable(spark, f"{folder}/verdicts")

    def admit(
        self, df: DataFrame, is_defect: Column, max_percent: int | Decimal
    ) -> DataFrame:
        """Publish or hold each load date in `df` and return the verdicts.

        Reprocessing a date overwrites its partition in both `published` and `held`, since its
        verdict may have changed. Other dates are left unchanged.
        """
        date_col = self._day.alias("load_date")
        within_threshold = F.col("defect_count") * 100 <= F.col("row_count") * F.lit(
            max_percent
        )
        verdicts = materialize(
            compute_defect_rates(df, date_col, is_defect).withColumn(
                "outcome", F.when(within_threshold, OK).otherwise(KO)
            )
        )
        # Safe to collect: there is only one row per calendar day.
        outcomes = dict(verdicts.select("load_date", "outcome").collect())
        partitions = {load_date.isoformat() for load_date in outcomes}
        passed = self._day.isin(
            [load_date for load_date in outcomes if outcomes[load_date] == OK]
        )
        run_in_parallel(
            self.spark,
            lambda: self.published.replace(df.filter(passed), partitions),
            lambda: self.held.replace(df.filter(~passed), partitions),
        )
        self.verdicts.upsert(verdicts, ["load_date"])
        published = self.published.read(partitions)
        published_counts = published.groupBy(date_col).agg(
            F.count("*").alias("published_rows")
        )
        return verdicts.join(published_counts, "load_date", "left").fillna(
            {"published_rows": 0}
        )
