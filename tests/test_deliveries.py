"""Tests for ingesting valid and malformed project folders and scan reports. All data is synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tablewarden.jobs import importing
from tablewarden.queries import reports
from tablewarden.sources import report_files
from tablewarden.sources.inputs import TableFolder
from tests.support import make_df, normalize_rows, write_tables

MODEL = r"""PROJECT p {
  name: " shop "
  version: "3"
}
/* on hold
Table old {
*/
Table SHOP."Owners" [headercolor: #369] {
  "full name" "double precision" [PK, default: 'a, not null', note: 'It\'s // [ok]'] // to drop }
  Note: '''
    fake int
  '''
  price decimal(9, 3) [not null, ref: < items.price] /* pk */
  typeless
  cut int [note: 'open]
  Table nested {
  indexes {
    price [pk]
  }
}
}
Ref link: items.(a, "b c") - SHOP.OWNERS.(x, y) [delete: cascade]
Ref: items.a >
table items {
  a int
}
"""

MANIFEST = """
usual: &usual {threshold_min: 0, threshold_max: 2.5}
dbml:
  - {name: other, schema: OTHER}
  - {name: shop, schema: LIVE_7, logical_schema: " sch_ref_shop", tag: main}
defaults_testcases_values: {tst_poids: 2, tst_source_cible_id: "2.5"}
business_validations:
  - validation_id: sign
    targets:
      - {<<: *usual, schema: SHOP, table: OWNERS, column: PRICE, rule_sql: "{column} < 0"}
      - {threshold_max: ~}
  - {validation_id: idle, targets: none}
"""

DELIVERIES = [
    (1, MANIFEST, MODEL),
    (2, MANIFEST, MODEL.replace("\n", "\r\n")),
    (3, "dbml: [", MODEL),
    (4, "", MODEL + "Enum cut {"),
    (5, None, None),
]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    pytest.importorskip("yaml")
    return write_tables(
        tmp_path_factory.mktemp("delivered"), {"project_files": DELIVERIES}
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_tables_are_numbered_by_project_and_declaration_order(
    spark, tmp_path, request, is_huge
):
    pytest.importorskip("yaml")
    if is_huge:
        request.getfixturevalue("as_if_huge")

    def make_delivery(folder_id: int | None, project: str, table_names: str) -> tuple:
        header = (
            f'Project p {{\n name: "{project}"\n version: "1"\n}}\n'
            if project
            else "\n" * 4
        )
        return (
            folder_id,
            "",
            header + "".join(f"Table {name} {{\n}}\n" for name in table_names),
        )

    rows = [
        make_delivery(1, "z", "old"),
        make_delivery(2, "z", "ba"),
        make_delivery(3, "w", "dcd"),
        (4, "", None),
    ]
    rows += [make_delivery(5, "x", ""), make_delivery(None, "v", "g")]
    # Every row with a duplicate folder ID is imported, unless the Project block is also duplicated.
    rows += [
        make_delivery(6, "y", "ef"),
        make_delivery(6, "", "ef"),
        make_delivery(7, "u", "h"),
        make_delivery(7, "u", "h"),
    ]
    importing.import_deliveries(make_df(spark, "project_files", rows), str(tmp_path))
    declared_tables_df = TableFolder(spark, str(tmp_path))["declared_tables"]
    actual_df = declared_tables_df.select("table_no", "project_name", "table_name")
    assert normalize_rows(actual_df) == normalize_rows(
        zip(range(1, 10), "wwwyyyyzz", "dcdeeffba")
    )


def test_merge_preview_handles_duplicates_and_nulls_with_auto_broadcast_disabled(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    scan_time = datetime(2025, 3, 9, 2, 30)
    later_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    checks = [
        {"attributes": {"TST_IDF": testcase_id}, "outcome": "pass"}
        for testcase_id in (*"abc", None)
    ]
    body = json.dumps({"checks": checks})
    pending_reports = [
        (1, scan_time, body),
        (1, scan_time, body),
        (2, None, body),
        (3, later_time, None),
        (4, later_time, ""),
    ]
    history = [("a", scan_time, 1.0, "KO")] * 2 + [
        ("b", scan_time, None, "OK"),
        ("c", later_time, None, "OK"),
    ]
    history += [(None, scan_time, 1.0, "KO"), ("a", None, None, "OK")]
    folder = write_tables(
        tmp_path, {"scan_reports": pending_reports, "result_history": history}
    )
    expected = [("a", scan_time, "update", 1.0, "KO", None, "OK", 1)] * 2
    expected += [("c", scan_time, "insert", None, None, None, "OK", 1)]
    expected += [
        (testcase_id, None, "insert", None, None, None, "OK", 2)
        for testcase_id in "abc"
    ]
    assert normalize_rows(
        reports.result_merge_changes(spark, folder)
    ) == normalize_rows(expected)


def test_paginated_listing_includes_empty_report_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_files, "_NAMES_PER_PAGE", 2)
    for name in ("1.json", "2.json", "3.json", "_4.json", "5.txt"):
        (tmp_path / name).touch()
    reports_df = report_files.read_report_files(spark, str(tmp_path))
    assert normalize_rows(reports_df.select("report_id", "body")) == [
        (1, ""),
        (2, ""),
        (3, ""),
    ]


def test_large_report_files_are_spread_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_files, "_BYTES_PER_TASK", 2**20)
    sizes = [200_000] * 30 + [100] * 600
    for report_id, size in enumerate(sizes):
        (tmp_path / f"{report_id}.json").write_text("{}".ljust(size))
    original_conf = spark.conf.getAll
    reports_df = report_files.read_report_files(spark, str(tmp_path))
    sizes_df = reports_df.select(
        F.spark_partition_id().alias("task"), F.length("body").alias("size")
    )
    partition_sizes = [
        total for _, total in sizes_df.groupBy("task").sum("size").collect()
    ]
    assert sum(partition_sizes) == sum(sizes) and max(partition_sizes) <= 2**20
    assert len(partition_sizes) <= 30 + spark.sparkContext.defaultParallelism
    assert reports_df.sparkSession is spark and spark.conf.getAll == original_conf
