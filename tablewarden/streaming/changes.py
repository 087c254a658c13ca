"""A keyed change log for streaming jobs, where each micro-batch appends only changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.operators.relational import first_per_key
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.stored import StoredTable

REMOVED = "is_removed"

# Number of batches between compactions, which reduce the log to one row per key.
BATCHES_PER_FOLD = 256


def should_compact(batch_id: int) -> bool:
    return batch_id > 0 and batch_id % BATCHES_PER_FOLD == 0


class ChangeLog:
    """A merge-on-read table: changes are appended, and reads return the latest row per `key`."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._key = list(key)
        self._changes = StoredTable(spark, path)

    def declare(self, schema: StructType | str) -> None:
        """Set the schema so that the table can be read before its first batch."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._changes.schema = (
            StructType([*fields]).add(REMOVED, "boolean").add("batch_id", "long")
        )

    def has_batch(self, batch_id: int) -> bool:
        return self._changes.has_batch(batch_id)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the full or partial keys in `only`."""
        changes = self._changes.read()
        if only is not None:
            changes = join_lookup(changes, only, only.columns, "left_semi").select(
                *changes.columns
            )
        return self._latest(changes).drop(REMOVED, "batch_id")

    def record(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, one row per key, unless the batch is already committed.

        A row with `is_removed` set is a tombstone that deletes its key.
        """
        if REMOVED not in changes.columns:
            changes = changes.withColumn(REMOVED, F.lit(False))
        if should_compact(batch_id) and self._changes.version > 1:
            self._changes.replace(self._latest(self._changes.read()))
        self._changes.append(
            changes.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        if self._changes.version > 1:
            changes = first_per_key(changes, self._key, [F.desc("batch_id")])
        return changes.filter(~F.col(REMOVED))
