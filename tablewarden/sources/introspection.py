"""Build control-table rows from Spark table schemas, for warehouses that don't list metadata."""

import functools
import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tablewarden.model import CONTROL_SCHEMAS, LIVE_CATALOG
from tablewarden.session import run_in_parallel
from tablewarden.sources.inputs import Warehouse
from tablewarden.sources.scratch import scratch_path
from tablewarden.sources.stored import StoredTable

# Schemas are fetched concurrently and written in batches of this size.
_DATASETS_PER_PAGE = 500

# Spark reports char and varchar columns as strings, with the declared type under this metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


@dataclass(frozen=True)
class Constraints:
    """Constraints that a Spark schema doesn't capture: the primary key, and foreign keys as a
    mapping from column to the referenced SCHEMA.TABLE.COLUMN."""

    key: Sequence[str] = ()
    references: Mapping[str, str] = field(default_factory=dict)


def list_columns(
    spark: SparkSession, warehouse: Warehouse, datasets: Iterable[str]
) -> DataFrame:
    """Return `warehouse_columns` rows, including comments, for the datasets that exist."""

    def fetch_column_rows(dataset: str) -> list[tuple]:
        df, (schema_name, _, table_name) = warehouse(dataset), dataset.partition(".")
        rows = []
        for position, column in enumerate([] if df is None else df.schema, 1):
            nullable = "YES" if column.nullable else "NO"
            identifiers = (
                LIVE_CATALOG,
                schema_name,
                table_name,
                column.name.upper(),
                position,
            )
            rows.append(
                (*identifiers, _type(column), nullable, column.metadata.get("comment"))
            )
        return rows

    path = scratch_path(spark, "columns")
    columns_table = StoredTable(spark, path, CONTROL_SCHEMAS["warehouse_columns"])
    for batch in itertools.batched(map(str.upper, datasets), _DATASETS_PER_PAGE):
        results = run_in_parallel(
            spark, *(functools.partial(fetch_column_rows, dataset) for dataset in batch)
        )
        columns_table.append(
            spark.createDataFrame(
                [*itertools.chain(*results)], columns_table.schema
            ).coalesce(1)
        )
    return columns_table.read()


def declare_tables(
    spark: SparkSession,
    warehouse: Warehouse,
    project: str,
    datasets: Mapping[str, Constraints],
    first_table_no: int = 1,
) -> DataFrame:
    """Bootstrap a model by building `declared_tables` rows from the datasets' current schemas."""
    rows = []
    for table_no, (dataset, constraints) in enumerate(datasets.items(), first_table_no):
        df = warehouse(dataset.upper())
        if df is None:
            raise LookupError(f"There is no table {dataset}")
        key_columns = {name.upper() for name in constraints.key}
        columns = [_to_declared_column(column, key_columns) for column in df.schema]
        references = []
        for column, target in constraints.references.items():
            parent_schema, parent_table, parent_column = target.upper().rsplit(".", 2)
            references.append(
                ([column.upper()], parent_schema, parent_table, [parent_column])
            )
        rows.append(
            (table_no, project, *dataset.upper().rsplit(".", 1), columns, references)
        )
    return spark.createDataFrame(rows, CONTROL_SCHEMAS["declared_tables"])


def _to_declared_column(column: StructField, key_columns: set[str]) -> tuple:
    name = column.name.upper()
    return (
        name,
        _type(column),
        name in key_columns,
        not column.nullable,
        column.metadata.get("comment"),
    )


def _type(column: StructField) -> str:
    return column.metadata.get(_DECLARED_TYPE_KEY, column.dataType.simpleString())
