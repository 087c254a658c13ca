"""Consistency checks across the declared models, warehouse column metadata and control tables."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.functions.names import parse_column_list, tidy_dataset
from tablewarden.functions.outcomes import evaluate_bounds, safe_divide
from tablewarden.functions.text import (
    regexp_extract_or_null,
    null_to_empty,
    quoted,
    remove_spaces,
)
from tablewarden.model import (
    KO,
    LIVE_CATALOG,
    LOWER_BOUND,
    OK,
    OTHER_KIND,
    TRACEABILITY,
    UPPER_BOUND,
)
from tablewarden.operators.history import OUTCOME, TESTCASE, TIME, VALUE
from tablewarden.operators.relational import explode_records, first_per_key, union_all
from tablewarden.operators.skew import join_lookup
from tablewarden.sources.scratch import materialize
from tablewarden.sources.stored import empty_table

_COLUMN_KEY = ["dataset", "column_name"]
_LENGTH_CHECK_SCHEMA = """
    table_name string, column_name string, declared_length int, max_length int, invalid_count bigint
"""


def drift(declared_columns: DataFrame, warehouse_columns: DataFrame) -> DataFrame:
    """Detect schema drift: columns that are missing, undeclared or of a different type."""

    def normalize(columns: DataFrame, side: str) -> DataFrame:
        return columns.select(
            "dataset",
            F.upper("column_name").alias("column_name"),
            F.upper(remove_spaces("data_type")).alias(f"{side}_type"),
            F.lit(side == "declared").alias("is_declared"),
        )

    physical_columns = _get_live_columns(warehouse_columns)
    all_columns = union_all(
        [
            normalize(declared_columns, "declared"),
            normalize(physical_columns, "physical"),
        ]
    )
    all_declared = F.bool_and("is_declared")
    none_declared = ~F.bool_or("is_declared")
    presence_status = F.when(all_declared, "missing").when(none_declared, "undeclared")
    unmatched_tables = (
        all_columns.groupBy("dataset").agg(presence_status.alias("table")).dropna()
    )
    drifted_columns = (
        all_columns.groupBy(*_COLUMN_KEY)
        .agg(
            presence_status.alias("column"),
            F.min("declared_type").alias("declared_type"),
            F.min("physical_type").alias("physical_type"),
        )
        .filter(
            F.col("column").isNotNull()
            | (F.col("declared_type") != F.col("physical_type"))
        )
    )
    drift_type = F.coalesce(
        F.concat(F.lit("table_"), "table"),
        F.concat(F.lit("column_"), "column"),
        F.lit("type_changed"),
    )
    return join_lookup(drifted_columns, unmatched_tables, ["dataset"], "left").select(
        *_COLUMN_KEY, drift_type.alias("drift"), "declared_type", "physical_type"
    )


def coverage(warehouse_columns: DataFrame, active_testcases: DataFrame) -> DataFrame:
    """Count each live table's columns: total, documented and covered by an active data check."""
    checked_columns = (
        active_testcases.filter(~F.col("kind").isin(TRACEABILITY, OTHER_KIND))
        .select(
            tidy_dataset("tst_table_cible").alias("dataset"),
            F.explode(parse_column_list("tst_champ_cible")).alias("column_name"),
            F.lit(True).alias("is_checked"),
        )
        .distinct()
    )
    return (
        _get_live_columns(warehouse_columns)
        .groupBy("dataset", F.upper("column_name").alias("column_name"))
        .agg(F.bool_or(_has_comment()).alias("is_documented"))
        .join(checked_columns, _COLUMN_KEY, "left")
        .groupBy("dataset")
        .agg(
            F.count("*").alias("column_count"),
            F.count_if("is_documented").alias("documented_count"),
            F.count_if("is_checked").alias("checked_count"),
            safe_divide(F.count_if("is_checked"), F.count("*")).alias("coverage"),
        )
    )


def with_new_comments(
    warehouse_columns: DataFrame, declared_columns: DataFrame
) -> DataFrame:
    """Add `new_comment`, the first declared note for each column that has no comment."""
    join_keys = ["_dataset", "_column"]
    notes = declared_columns.filter(F.col("note") != "").withColumns(
        {"_dataset": F.col("dataset"), "_column": F.upper("column_name")}
    )
    first_notes = first_per_key(notes, join_keys, ["table_no", "ordinal"]).select(
        *join_keys, "note"
    )
    keyed_columns = warehouse_columns.withColumns(
        {"_dataset": _physical_dataset(), "_column": F.upper("column_name")}
    )
    return join_lookup(keyed_columns, first_notes, join_keys, "left").select(
        *warehouse_columns.columns,
        F.when(~_has_comment(), F.col("note")).alias("new_comment"),
    )


def check_varchar_lengths(
    declared_tables: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the max length and over-limit row count of each string column declared varchar(n).

    Names are matched case-insensitively. If a column has several declarations, the smallest limit
    applies.
    """
    string_columns = {
        (table_name.lower(), column.lower()): column
        for table_name, table in tables.items()
        for column, dtype in table.dtypes
        if dtype == "string"
    }
    schema = StructType.fromDDL(_LENGTH_CHECK_SCHEMA)
    checks_by_table = defaultdict(list)
    for table_name, column, limit in _collect_declared_lengths(
        declared_tables, string_columns
    ):
        length = F.length(quoted(string_columns[table_name, column]))
        values = (table_name, column, limit, F.max(length), F.count_if(length > limit))
        checks_by_table[table_name].append(dict(zip(schema.names, values)))
    results = [
        table.agg(explode_records(checks_by_table[table_name.lower()]))
        for table_name, table in tables.items()
        if table_name.lower() in checks_by_table
    ]
    results_df = union_all(
        [empty_table(declared_tables.sparkSession, schema), *results]
    )
    return results_df.withColumn("outcome", evaluate_bounds(F.col("invalid_count")))


def audit_control_tables(
    history: DataFrame, testcases: DataFrame, metrics: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count broken references and inconsistencies in the control tables by finding and testcase."""
    metric_ids = metrics.select(F.col("met_idf").alias("tst_idf_metrique"), "met_idf")
    with_metrics = join_lookup(testcases, metric_ids, ["tst_idf_metrique"], "left")
    version_ids = versions.select(
        F.col("dbv_idf").alias("tst_id_dbml_version"), "dbv_idf"
    )
    testcase_findings = _unpivot_findings(
        join_lookup(with_metrics, version_ids, ["tst_id_dbml_version"], "left"),
        {
            "unknown_metric": F.col("met_idf").isNull(),
            "unknown_version": ~F.equal_null("tst_id_dbml_version", "dbv_idf"),
            "bad_bounds": F.coalesce(
                F.col(LOWER_BOUND) > F.col(UPPER_BOUND), F.lit(True)
            ),
        },
    )
    results = history.withColumnRenamed(TESTCASE, "tst_idf")
    expiry_dates = testcases.select(
        "tst_idf", "tst_valide_jusqua", F.lit(True).alias("is_known")
    )
    is_unknown = F.col("is_known").isNull()
    ran_after_expiry = F.to_date(TIME) >= F.col("tst_valide_jusqua")
    flagged_testcases = materialize(
        results.groupBy("tst_idf")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(OUTCOME).isin(OK, KO) & F.col(VALUE).isNull()).alias(
                "valueless"
            ),
            F.max(TIME).alias(TIME),
        )
        .join(expiry_dates, "tst_idf", "left")
        .filter(is_unknown | (F.col("valueless") > 0) | ran_after_expiry)
    )
    orphan_count = F.when(is_unknown, F.col("rows"))
    result_findings = _unpivot_findings(
        flagged_testcases,
        {"unknown_testcase": orphan_count, "missing_value": F.col("valueless")},
    )
    # Compare individual results only for the few testcases whose latest run is on or after expiry.
    expired = flagged_testcases.filter(ran_after_expiry).select(
        "tst_idf", "tst_valide_jusqua"
    )
    late_counts = (
        join_lookup(results, expired, ["tst_idf"])
        .filter(ran_after_expiry)
        .groupBy("tst_idf")
        .count()
    )
    expiry_findings = _unpivot_findings(
        late_counts, {"ran_after_expiry": F.col("count")}
    )
    return union_all([testcase_findings, result_findings, expiry_findings])


def _collect_declared_lengths(
    declared_tables: DataFrame, column_keys: Iterable[tuple[str, str]]
) -> list[Row]:
    """Collect (table, column, length) for the lowercase `column_keys` declared as varchar(n)."""
    key_cols = [F.lower("table_name"), F.lower("column_name")]
    length = regexp_extract_or_null(
        F.lower(remove_spaces("data_type")), r"\Avarchar\((\d+)\)\z"
    )
    requested_keys = F.lit([list(key) for key in column_keys]).cast(
        "array<array<string>>"
    )
    return (
        declared_tables.select("table_name", F.inline("cols"))
        .filter(F.array_contains(requested_keys, F.array(*key_cols)))
        .groupBy(*key_cols)
        .agg(F.min(length.try_cast("int")).alias("length"))
        .filter(F.col("length").isNotNull())
        .collect()
    )


def _unpivot_findings(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    records = (
        {
            "finding": finding,
            "testcase_id": F.col("tst_idf"),
            "row_count": count.cast("bigint"),
        }
        for finding, count in counts.items()
    )
    return df.select(explode_records(records)).filter(F.col("row_count") > 0)


def _physical_dataset() -> Column:
    return F.upper(F.concat_ws(".", "table_schema", "table_name"))


def _has_comment() -> Column:
    return null_to_empty("column_comment") != ""


def _get_live_columns(warehouse_columns: DataFrame) -> DataFrame:
    live_columns = warehouse_columns.filter(F.col("table_catalog") == LIVE_CATALOG)
    return live_columns.withColumn("dataset", _physical_dataset())
