"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.model import CONTROL_SCHEMAS
from tablewarden.queries import retail
from tablewarden.queries.statements import statement

SCHEMAS = {
    **CONTROL_SCHEMAS,
    **retail.SCHEMAS,
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, given a table name or DDL schema. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence]) -> str:
    """Write every table in SCHEMAS to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in the folder."""
    return connect_duckdb(folder).sql(statement(query_name)).to_arrow_table()


def normalize_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a canonical order, with floats rounded to ten significant digits."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    rounded_rows = (
        tuple(float(f"{v:.10g}") + 0.0 if isinstance(v, float) else v for v in row)
        for row in table
    )
    return sorted(rounded_rows, key=repr)


def evaluate_column_function(
    spark: SparkSession, function, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("place", function(df.value)).collect())]


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def list_commit_files(folder: Path | str) -> set[Path]:
    """Return the commit files of all stored tables under the folder."""
    return set(Path(folder).rglob("commits/*.json"))
