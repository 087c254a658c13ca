"""Compile active testcases into a stored check plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.plans.screening import check_plan, left_out, screen
from tablewarden.session import run_in_parallel
from tablewarden.sources.stored import StoredTable

# Part of the storage layout: a plan must be read with the bucket count it was written with.
DATASET_BUCKETS = 32


class PlanStore:
    """Stores a check plan and, in `skipped`, the excluded testcases with their skip reasons.

    Partitioning by dataset would create millions of small files. Datasets are hashed into sorted
    buckets instead, so reading one dataset opens a single bucket and skips most of its data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.skipped = StoredTable(spark, f"{folder}/skipped_testcases")
        self._checks = StoredTable(
            spark,
            f"{folder}/check_plan",
            partition=F.pmod(F.xxhash64("dataset"), F.lit(DATASET_BUCKETS)),
            sort_by=["dataset"],
        )

    def build(self, active_testcases: DataFrame) -> None:
        """Screen the active testcases and overwrite the existing plan."""
        screened = screen(active_testcases)
        run_in_parallel(
            self.spark,
            lambda: self._checks.replace(check_plan(screened)),
            lambda: self.skipped.replace(left_out(screened)),
        )

    def checks(self, dataset: str | None = None) -> DataFrame:
        """Return the planned checks, optionally filtered to one dataset."""
        if dataset is None:
            return self._checks.read()
        dataset_df = self.spark.range(1).select(F.lit(dataset).alias("dataset"))
        bucket = self._checks.partitions_of(dataset_df)
        return self._checks.read(bucket).filter(F.col("dataset") == dataset)
