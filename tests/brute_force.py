"""Naive reference implementation of a full data quality run, using one DuckDB query per check."""

import duckdb
from tablewarden.queries.statements import statement


def _build_check_sql(check: dict, tables: dict[str, str]) -> str:
    column = check["check_columns"]
    if check["kind"] == "tracabilite":
        return f"""
            SELECT coalesce(avg((coalesce(column_comment, '') = '')::INT), {check["high"]} + 1)
            FROM warehouse_columns
            WHERE table_schema || '.' || table_name = '{check["dataset"]}'
              AND column_name = '{column}'"""
    table = tables[check["dataset"]]
    if check["kind"] == "completude":
        return f'SELECT 100 * avg(("{column}" IS NULL)::INT) FROM {table}'
    if check["kind"] == "unicite":
        not_null_filter = " AND ".join(
            f"{name} IS NOT NULL" for name in column.split(",")
        )
        duplicate_keys_sql = f"SELECT 1 FROM {table} WHERE {not_null_filter} GROUP BY {column} HAVING count(*) > 1"
        duplicate_count_sql = f"SELECT count(*) FROM ({duplicate_keys_sql})"
        return (
            f"SELECT 100 * ({duplicate_count_sql}) / nullif(count(*), 0) FROM {table}"
        )
    if check["kind"] == "integrite":
        parent_table = tables[check["ref_dataset"]]
        parent_subquery = (
            f"FROM {parent_table} p WHERE p.{check['ref_column']} = c.{column}"
        )
        return f"SELECT count(c.{column}) FROM {table} c WHERE NOT EXISTS ({parent_subquery})"
    predicate = (
        check["rule_sql"]
        .replace("{column}", column)
        .replace("REGEXP_LIKE", "regexp_full_match")
    )
    return f"SELECT count(*), count({column}) FROM {table} WHERE {predicate}"
