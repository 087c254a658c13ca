"""Read input tables and resolve dataset names to tables."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablewarden.functions.text import quoted
from tablewarden.model import CONTROL_SCHEMAS
from tablewarden.sources import files
from tablewarden.sources.stored import StoredTable

Warehouse = Callable[[str], DataFrame | None]
"""Resolves an uppercase SCHEMA.TABLE name to its table, or None if there is no such table."""

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class TableFolder:
    """A folder of tables. Table `x` resolves to the first of these that exists:

    * `x/`, a stored table written by a job;
    * `x.parquet`, a Parquet file or directory;
    * `x.json`, a JSON file or directory, useful for handwritten manifests and models.
    """

    spark: SparkSession
    path: str
    schemas: Mapping[str, str] = field(default_factory=lambda: CONTROL_SCHEMAS)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        if (stored_table := self._stored(name)).version:
            return stored_table.read()
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        if files.exists(self.spark, self._location(name)):
            return reader.parquet(self._location(name))
        if files.exists(self.spark, self._location(name, ".json")):
            return reader.json(
                self._location(name, ".json"), multiLine=True, mode="FAILFAST"
            )
        raise FileNotFoundError(f"There is no table {name} in {self.path}")

    def __contains__(self, name: str) -> bool:
        paths = (self._location(name, suffix) for suffix in (_SUFFIX, ".json"))
        return self._stored(name).version > 0 or any(
            files.exists(self.spark, p) for p in paths
        )

    def parquet_names(self) -> list[str]:
        entries = files.list_folder(self.spark, self.path)
        return [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]

    def stream(self, name: str, files_per_batch: int | None = 1000) -> DataFrame:
        """Stream a Parquet table's existing and new files, splitting any backlog into batches."""
        reader = self.spark.readStream.schema(
            self.schemas.get(name) or self[name].schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        location = self._location(name)
        if not files.exists(self.spark, location):
            raise FileNotFoundError(f"No table at {location}")
        if not files.is_folder(self.spark, location):
            # The file source accepts a directory or a glob pattern, but not a single file path.
            location = re.sub(r"(.)$", r"[\1]", location)
        return reader.parquet(location)

    def _location(self, name: str, suffix: str = _SUFFIX) -> str:
        return f"{str(self.path).rstrip('/')}/{name}{suffix}"

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self._location(name, ""))


def folder_warehouse(
    spark: SparkSession, path: str, schema: str, tables: Iterable[str] | None = None
) -> Warehouse:
    """Expose a folder's tables, optionally limited to `tables`, as the datasets of one schema.

    Table schemas are inferred from the files, so missing declared columns can be detected.
    """
    folder = TableFolder(spark, path, schemas={})
    existing_tables = (
        folder.parquet_names() if tables is None else [t for t in tables if t in folder]
    )
    table_names = {f"{schema}.{name}".upper(): name for name in existing_tables}
    return lambda dataset: (
        folder[table_names[dataset]] if dataset in table_names else None
    )


def catalog_warehouse(spark: SparkSession) -> Warehouse:
    """Resolve datasets through the session's catalogs, regardless of format or connector."""

    def resolve_table(dataset: str) -> DataFrame | None:
        name = ".".join(quoted(part.strip()) for part in dataset.split("."))
        return spark.table(name) if spark.catalog.tableExists(name) else None

    return resolve_table
