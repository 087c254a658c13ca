"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial data to readers and loses the table if the
job fails. Instead, each write goes to a new folder and becomes visible once a numbered commit file
listing the active folders is created. Only affected partitions are rewritten, and nothing is ever
deleted. Concurrent writers are not supported.
"""

import functools
import itertools
import json
import uuid
import weakref
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.sources import files
from tablewarden.sources.scratch import materialize_measured, scratch_scope

_PARTITION = "_partition"
_WHOLE_TABLE = "all"

# Sentinel folder name: read the partition's rows from the seed files.
_SEED = "seed"

# Tiered compaction threshold: this many folders in a tier are merged into one in the next tier.
_FOLDERS_PER_TIER = 32

Folders = dict[str, list[str]]

# Maps temp view names to table paths, per session.
_registered_views: weakref.WeakKeyDictionary[SparkSession, dict[str, str]] = (
    weakref.WeakKeyDictionary()
)


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: Folders = field(default_factory=dict)
    batch_id: int = -1
    seed_files: list[str] = field(default_factory=list)
    seed_partition: str | None = None


class StoredTable:
    """A versioned Parquet table stored under `path`.

    :param schema: the table schema. Defaults to the schema of the most recent write.
    :param seed: the initial rows, copied in on the first write. Plain Parquet files are referenced
        in place instead, provided `partition` is None or a SQL string.
    :param partition: a non-null, low-cardinality expression, such as a date. Its values, cast to
        string, are the partition names.
    :param rebalance: shuffle by partition before writing to reduce the files per partition.
    :param sort_by: columns to sort each file by, so that filters on them can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        seed: DataFrame | None = None,
        partition: Column | str | None = None,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._seed = seed
        self._partition_sql = partition if isinstance(partition, str) else None
        self._partition = F.expr(partition) if self._partition_sql else partition
        self._rebalance = rebalance
        self._sort_by = sort_by
        self._known = _Commit()

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if the table has never been written."""
        return self._current().number

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed and must not be reapplied."""
        return batch_id <= self._current().batch_id

    def partitions(self) -> list[str]:
        return sorted(self._current().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in `df`."""
        return [
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later writes."""
        commit = self._current()
        if commit.number == 0 and self._seed is not None:
            return (
                self._seed
                if partitions is None
                else self._within(self._seed, partitions)
            )
        if self.schema is None and commit.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        folders = {
            name: paths
            for name, paths in commit.folders.items()
            if partitions is None or name in partitions
        }
        return self._load(folders, self.schema or StructType.fromJson(commit.schema))

    def expose(self, name: str) -> None:
        """Register the table as a temp view that is refreshed on every commit."""
        _registered_views.setdefault(self.spark, {})[name.lower()] = files.qualify_path(
            self.spark, self.path
        )
        self.read().createOrReplaceTempView(name)

    def create(self) -> None:
        """Create the table if it doesn't exist, either from the seed or empty."""
        if self.version:
            return
        can_reference_seed = self._seed is not None and (
            self._partition is None or self._partition_sql
        )
        if not (
            can_reference_seed
            and (seed_files := files.get_backing_parquet_files(self._seed))
        ):
            self.replace(self.read())
            return
        partitions = (
            self.partitions_of(self._seed) if self._partition_sql else [_WHOLE_TABLE]
        )
        base = _Commit(seed_files=seed_files, seed_partition=self._partition_sql)
        self._commit(
            base, self._seed, {name: [_SEED] for name in partitions}, batch_id=None
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        if partitions is None:
            base, retained_folders = self._current(), {}
        else:
            base = self._with_seed()
            retained_folders = {
                name: paths
                for name, paths in base.folders.items()
                if name not in partitions
            }
        self._commit(
            base, df, _merge_folders(retained_folders, self._write(df)), batch_id
        )

    def refresh(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless it already contains exactly the same rows."""
        if self.version:
            existing = self.read()
            if df.exceptAll(existing).union(existing.exceptAll(df)).isEmpty():
                return
        self.replace(df)

    def update(self, df: DataFrame, changes: DataFrame) -> None:
        """Set the table's contents to `df`, rewriting only the partitions affected by `changes`."""
        if self.version == 0:
            self.replace(df)
        elif affected_partitions := self.partitions_of(changes):
            self.replace(self._within(df, affected_partitions), affected_partitions)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `df` and return the appended rows, read back from storage.

        Already committed micro-batches are skipped. An empty append leaves an existing table as is.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return self.read([])
        base = self._with_seed()
        new_folders = self._write(df)
        if new_folders or base.number == 0:
            self._commit(
                base,
                df,
                self._tiered(_merge_folders(base.folders, new_folders), df),
                batch_id,
            )
        return self._load(new_folders, self.schema or df.schema)

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert and return the rows whose key isn't in the table. `df` must be unique by `key`."""
        return self.append(df.join(self.read(), list(key), "left_anti"))

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. `df` must be unique by `key`.

        The key must determine the partition. Unchanged rows don't trigger a rewrite.
        """
        if self.version == 0 and self._seed is None:
            self.replace(df)
            return
        with scratch_scope(self.spark):
            df, affected_partitions = self._staged(df.select(*self.read([]).columns))
            if self.version:
                existing = self.read(affected_partitions)
                join_condition = [
                    df[name].eqNullSafe(existing[name]) for name in df.columns
                ]
                affected_partitions = self.partitions_of(
                    df.join(existing, join_condition, "left_anti")
                )
                if not affected_partitions:
                    return
                df = self._within(df, affected_partitions)
            else:
                # The seed isn't committed yet, so write all of it along with the new rows.
                affected_partitions = None
            unmatched = self.read(affected_partitions).join(df, list(key), "left_anti")
            self.replace(unmatched.unionByName(df), affected_partitions)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition that has more than `max_folders` folders into a single folder."""
        base = self._current()
        compacted = {
            name: [self._gather(self.read([name]), max(map(_parse_tier, paths)))]
            for name, paths in base.folders.items()
            if len(paths) > max_folders
        }
        if compacted:
            self._commit(base, self.read([]), base.folders | compacted, batch_id=None)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced data folders, which a retention job can delete between runs."""
        active = {
            path.split("/")[0]
            for paths in self._current().folders.values()
            for path in paths
        }
        names = files.list_folder(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in active]

    def _tiered(self, folders: Folders, df: DataFrame) -> Folders:
        """Compact full tiers. This keeps commit files small and rewrites a row once per tier."""
        compacted = {name: [] for name in folders}
        for name, paths in folders.items():
            for tier, tier_paths in itertools.groupby(paths, _parse_tier):
                if len(tier_paths := list(tier_paths)) >= _FOLDERS_PER_TIER:
                    tier_rows = self._load({name: tier_paths}, self.schema or df.schema)
                    tier_paths = [self._gather(tier_rows, tier)]
                compacted[name] += tier_paths
        return compacted

    def _gather(self, df: DataFrame, tier: int) -> str:
        folder = f"{uuid.uuid4().hex}.{tier + 1}"
        df.hint("rebalance").write.parquet(f"{self.path}/data/{folder}")
        return folder

    def _partition_name(self) -> Column:
        return (
            F.lit(_WHOLE_TABLE)
            if self._partition is None
            else self._partition.cast("string")
        )

    def _within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        return df.filter(self._partition_name().isin(*partitions))

    def _staged(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize `df` and return it with the names of the partitions it affects."""
        df, metrics = materialize_measured(
            df, names=F.collect_set(self._partition_name())
        )
        return df, metrics["names"]

    def _with_seed(self) -> _Commit:
        if self._seed is not None:
            self.create()
        return self._current()

    def _current(self) -> _Commit:
        """Find the latest commit by exponential search, relying on consecutive commit numbers."""
        number, step = self._known.number, 1
        while step:
            if files.exists(self.spark, self._commit_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            commit_json = files.read_text(self.spark, self._commit_file(number))
            self._known = _Commit(**json.loads(commit_json))
        return self._known

    def _commit(
        self, base: _Commit, df: DataFrame, folders: Folders, batch_id: int | None
    ) -> None:
        commit = _Commit(
            number=base.number + 1,
            schema=(self.schema or df.schema).jsonValue(),
            folders=folders,
            batch_id=base.batch_id if batch_id is None else batch_id,
            seed_files=(
                base.seed_files if _SEED in itertools.chain(*folders.values()) else []
            ),
            seed_partition=base.seed_partition,
        )
        files.create_text(
            self.spark, self._commit_file(commit.number), json.dumps(asdict(commit))
        )
        self._known = commit
        for name, path in list(_registered_views.get(self.spark, {}).items()):
            if path == files.qualify_path(self.spark, self.path):
                self.read().createOrReplaceTempView(name)

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}.json"

    def _write(self, df: DataFrame) -> Folders:
        """Write `df` to a new folder and return the non-empty folders by partition."""
        folder = uuid.uuid4().hex
        output_path = f"{self.path}/data/{folder}"
        if self.schema is not None:
            df = df.select(*self.schema.names)
        if self._partition is None:
            observation = Observation()
            df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
            df.observe(observation, F.count("*").alias("rows")).write.parquet(
                output_path
            )
            return {_WHOLE_TABLE: [folder]} if observation.get["rows"] else {}
        df = df.withColumn(_PARTITION, self._partition)
        if self._rebalance:
            df = df.hint("rebalance", _PARTITION)
        df = df.sortWithinPartitions(_PARTITION, *self._sort_by)
        df.write.partitionBy(_PARTITION).parquet(output_path)
        return {
            unquote(name.partition("=")[2]): [f"{folder}/{name}"]
            for name in files.list_folder(self.spark, output_path)
            if name.startswith(f"{_PARTITION}=")
        }

    def _load(self, folders: Folders, schema: StructType) -> DataFrame:
        dfs = []
        reader = self.spark.read.schema(schema)
        commit = self._known
        if data_paths := [
            path for path in itertools.chain(*folders.values()) if path != _SEED
        ]:
            dfs.append(
                reader.parquet(*(f"{self.path}/data/{path}" for path in data_paths))
            )
        if seed_partitions := [
            name for name, paths in folders.items() if _SEED in paths
        ]:
            seed = reader.parquet(*commit.seed_files)
            if commit.seed_partition:
                seed = seed.filter(
                    F.expr(commit.seed_partition).cast("string").isin(seed_partitions)
                )
            dfs.append(seed)
        return functools.reduce(
            DataFrame.union, dfs or [empty_table(self.spark, schema)]
        )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def _parse_tier(path: str) -> int:
    return int(path.split("/")[0].partition(".")[2] or 0)


def _merge_folders(left: Folders, right: Folders) -> Folders:
    return {
        name: left.get(name, []) + right.get(name, []) for name in sorted(left | right)
    }
