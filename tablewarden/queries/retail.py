"""Tables, keys, foreign keys and rules of the retail warehouse that the built-in queries check."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.rules import Rule
from tablewarden.model import CONTROL_SCHEMAS
from tablewarden.operators.checks import is_complete
from tablewarden.operators.relational import union_all
from tablewarden.sources.control import ControlStore
from tablewarden.sources.inputs import TableFolder, Warehouse, folder_warehouse
from tablewarden.sources.scratch import scratch_path

PROJECT = "retail"
NEW_PROJECT = "mart"

# Default as-of time for the queries.
RUN_TIME = datetime(2025, 7, 1, 6)
TODAY = RUN_TIME.date()

LOADED_AT = "loaded_at"
CUSTOMERS = "raw_customer"
ORDERS = "raw_orders"
LINES = "raw_lineitem"
OFFERS = "raw_partsupp"

SCHEMAS = {
    CUSTOMERS: """
        c_custkey bigint, c_name string, c_address string, c_nationkey int, c_phone string,
        c_acctbal decimal(12,2), c_mktsegment string, c_comment string, loaded_at timestamp_ntz
    """,
    ORDERS: """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(12,2),
        o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int,
        o_comment string, loaded_at timestamp_ntz
    """,
    LINES: """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity decimal(12,2), l_extendedprice decimal(12,2), l_discount decimal(12,2),
        l_tax decimal(12,2), l_returnflag string, l_linestatus string, l_shipdate date,
        l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string,
        l_comment string, loaded_at timestamp_ntz
    """,
    OFFERS: """
        ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost decimal(12,2),
        ps_comment string, loaded_at timestamp_ntz
    """,
}

KEYS = {
    CUSTOMERS: ["c_custkey"],
    ORDERS: ["o_orderkey"],
    LINES: ["l_orderkey", "l_linenumber"],
    OFFERS: ["ps_partkey", "ps_suppkey"],
}

# Foreign key columns that reference another raw table.
REFERRING_COLUMNS = {
    LINES: ["l_orderkey", "l_partkey", "l_suppkey"],
    ORDERS: ["o_custkey"],
}

# The tables in the data folder that back each project's datasets.
PROJECT_TABLES = {
    PROJECT: (*KEYS, "nation"),
    NEW_PROJECT: (
        "customer",
        "orders",
        "lineitem",
        "part",
        "supplier",
        "nation",
        "region",
    ),
}


class Reference(NamedTuple):
    child: str
    child_column: str
    parent: str
    parent_column: str

    @property
    def child_label(self) -> str:
        return f"{self.child}.{self.child_column}"

    @property
    def parent_label(self) -> str:
        return f"{self.parent}.{self.parent_column}"

    def ends(self, folder: TableFolder) -> tuple[DataFrame, str, DataFrame, str]:
        return (
            folder[self.child],
            self.child_column,
            folder[self.parent],
            self.parent_column,
        )


REFERENCES = (
    Reference(LINES, "l_orderkey", ORDERS, "o_orderkey"),
    Reference(LINES, "l_partkey", OFFERS, "ps_partkey"),
    Reference(ORDERS, "o_custkey", CUSTOMERS, "c_custkey"),
    Reference(CUSTOMERS, "c_nationkey", "nation", "n_nationkey"),
)

# The twelve standard business rules, by table. Each condition is true for an invalid row.
RULES = {
    CUSTOMERS: (
        Rule("positive_balance", "c_acctbal", "{column} < 0"),
        Rule("phone_format", "c_phone", "NOT REGEXP_LIKE({column}, '^[0-9+() -]+$')"),
        Rule(
            "mktsegment_allowed_values",
            "c_mktsegment",
            "{column} NOT IN ('AUTOMOBILE', 'BUILDING', 'MACHINERY', 'HOUSEHOLD', 'FURNITURE')",
        ),
    ),
    ORDERS: (
        Rule("order_status_valid", "o_orderstatus", "{column} NOT IN ('O', 'F', 'P')"),
        Rule("order_price_positive", "o_totalprice", "{column} <= 0"),
        Rule(
            "order_priority_valid",
            "o_orderpriority",
            "{column} NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')",
        ),
    ),
    LINES: (
        Rule("discount_range_valid", "l_discount", "{column} < 0 OR {column} > 1"),
        Rule("tax_range_valid", "l_tax", "{column} < 0 OR {column} > 1"),
        Rule("quantity_positive", "l_quantity", "{column} <= 0"),
        Rule("shipdate_coherence", "l_shipdate", "{column} > l_receiptdate"),
    ),
    OFFERS: (Rule("available_qty_nonnegative", "ps_availqty", "{column} < 0"),),
    "nation": (
        Rule("nation_region_valid", "n_regionkey", "{column} NOT IN (0, 1, 2, 3, 4)"),
    ),
}

_RULES_BY_ID = {rule.rule_id: rule for rules in RULES.values() for rule in rules}


def line_faults(spark: SparkSession, **extra_faults: Column) -> dict[str, Column]:
    """Return the fault conditions for an order line, keyed by name in reporting order."""
    return {
        "missing_key": ~is_complete(KEYS[LINES]),
        **extra_faults,
        "bad_quantity": _RULES_BY_ID["quantity_positive"].violation(spark),
        "bad_discount": _RULES_BY_ID["discount_range_valid"].violation(spark),
        "bad_tax": _RULES_BY_ID["tax_range_valid"].violation(spark),
        "bad_dates": _RULES_BY_ID["shipdate_coherence"].violation(spark),
    }


def order_faults(spark: SparkSession, **extra_faults: Column) -> dict[str, Column]:
    """Return the fault conditions for an order, keyed by name in reporting order."""
    return {
        "missing_key": ~is_complete(KEYS[ORDERS]),
        **extra_faults,
        "bad_status": _RULES_BY_ID["order_status_valid"].violation(spark),
        "bad_price": _RULES_BY_ID["order_price_positive"].violation(spark),
        "bad_priority": _RULES_BY_ID["order_priority_valid"].violation(spark),
    }


def tables(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(spark, data_dir, {**CONTROL_SCHEMAS, **SCHEMAS})


def warehouse(folder: TableFolder, project: str) -> Warehouse:
    """Expose the folder's tables under a schema named after the project."""
    return folder_warehouse(
        folder.spark, folder.path, project, PROJECT_TABLES.get(project)
    )


def previous_month_start(day: date) -> date:
    """Return the first day of the previous calendar month."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return str(output) if output else scratch_path(spark, "output")


def create_seeded_store(
    folder: TableFolder, output: str | None, *seed_tables: str
) -> ControlStore:
    """Create a control store in `output`, seeding the named tables from the input folder."""
    path = resolve_output_folder(folder.spark, output)
    return ControlStore(
        folder.spark, path, {name: folder[name] for name in seed_tables}
    )


def union_with_label(
    label_column: str, results: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Union named DataFrames, prepending a `label_column` that holds each one's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in results
    )
