"""What the batch jobs leave behind, and that repeating them does no harm."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewarden.jobs.cumulative import IncrementalScan
from tablewarden.jobs.deduplication import LatestRecordsTable
from tablewarden.jobs.quarantine import LoadQualityGate, RoutedTable
from tablewarden.queries import governance, monitoring, repairs, reports, retail
from tablewarden.sources import files
from tablewarden.sources.stored import StoredTable
from tests.support import list_commit_files, make_df, normalize_rows, run_reference_sql


def read_stored_table(spark, folder, name: str):
    return StoredTable(spark, f"{folder}/{name}").read()


@pytest.fixture
def inputs(spark, awkward_dir):
    return retail.tables(spark, awkward_dir)


@pytest.fixture
def crash_at(monkeypatch):
    """Make the next commit of the named table fail."""

    def arm(table: str) -> None:
        create_text = files.create_text

        def crash(spark, path, text):
            if f"/{table}/" in path:
                monkeypatch.undo()
                raise ConnectionError(path)
            create_text(spark, path, text)

        monkeypatch.setattr(files, "create_text", crash)

    return arm


@pytest.mark.parametrize(
    "job",
    [
        reports.publish_results,
        monitoring.compact_result_history,
        governance.retire_superseded_testcases,
        governance.fill_column_comments,
        repairs.incremental_scan,
    ],
)
def test_a_second_run_commits_nothing(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, tmp_path)
    first = list_commit_files(tmp_path)
    job(spark, awkward_dir, tmp_path)
    assert first and list_commit_files(tmp_path) == first


@pytest.mark.parametrize(
    "job",
    [
        repairs.quarantine_lines,
        repairs.cascade_quarantine,
        repairs.resolve_duplicate_orders,
        repairs.daily_load_gate,
        repairs.backfill_monthly_checks,
    ],
)
def test_a_second_run_replaces_the_first(spark, awkward_dir, tmp_path, job):
    def contents() -> dict:
        tables = {path.parent.parent for path in list_commit_files(tmp_path)}
        return {
            table: normalize_rows(
                read_stored_table(spark, table, "").drop("rows_by_month")
            )
            for table in tables
        }

    job(spark, awkward_dir, tmp_path)
    first = contents()
    assert normalize_rows(job(spark, awkward_dir, tmp_path)) == normalize_rows(
        run_reference_sql(job.__name__, awkward_dir)
    )
    assert first and contents() == first


def test_publishing_accounts_for_every_report_and_entry(
    spark, awkward_dir, inputs, tmp_path
):
    reports.publish_results(spark, awkward_dir, tmp_path)
    accounts = normalize_rows(run_reference_sql("load_report_folder", awkward_dir))
    assert (
        normalize_rows(read_stored_table(spark, tmp_path, "report_accounts"))
        == accounts
    )
    unreadable = [report_id for report_id, readable, *_ in accounts if not readable]
    broken = inputs["scan_reports"].filter(F.col("report_id").isin(unreadable))
    assert normalize_rows(
        read_stored_table(spark, tmp_path, "unreadable_reports")
    ) == normalize_rows(broken)
    nameless = run_reference_sql("recover_legacy_results", awkward_dir).select(
        [0, 1, 2]
    )
    assert normalize_rows(
        read_stored_table(spark, tmp_path, "unidentified_entries")
    ) == normalize_rows(nameless)


def test_loading_a_folder_quarantines_files_by_name(spark, awkward_dir, tmp_path):
    accounts = reports.load_report_folder(spark, awkward_dir, tmp_path).collect()
    names = {
        row.file_name
        for row in read_stored_table(spark, tmp_path, "quarantine").collect()
    }
    assert names == {f"{row.report_id}.json" for row in accounts if not row.readable}
    assert read_stored_table(spark, tmp_path, "entries").count() == sum(
        row.entry_count for row in accounts
    )


def test_clean_and_quarantined_lines_are_exactly_the_input(
    spark, awkward_dir, inputs, tmp_path
):
    repairs.quarantine_lines(spark, awkward_dir, tmp_path)
    lines = RoutedTable(spark, f"{tmp_path}/raw_lineitem")
    both = lines.accepted().union(lines.quarantined().drop("reasons"))
    assert normalize_rows(both) == normalize_rows(inputs["raw_lineitem"])


def test_a_cascade_leaves_no_orphan_among_the_accepted(spark, small_dir, tmp_path):
    repairs.cascade_quarantine(spark, small_dir, tmp_path)
    for child, column, parent, parent_column in (
        retail.REFERENCES[0],
        retail.REFERENCES[2],
    ):
        children = RoutedTable(spark, f"{tmp_path}/{child}").accepted()
        parents = RoutedTable(spark, f"{tmp_path}/{parent}").accepted()
        assert not children.isEmpty()
        assert (
            children.select(column)
            .dropna()
            .subtract(parents.select(parent_column))
            .isEmpty()
        )


def test_months_can_be_merged_in_any_order_and_twice(
    spark, awkward_dir, inputs, tmp_path
):
    orders = inputs["raw_orders"]
    latest = LatestRecordsTable(
        spark, str(tmp_path), ["o_orderkey"], "loaded_at", ["o_totalprice"]
    )
    for month in (6, 1, 7, 3, 6, 5, 2, 1):
        latest.merge_month(orders, date(2025, month, 1))
    expected = run_reference_sql("resolve_duplicate_orders", awkward_dir)
    assert normalize_rows(
        latest.read().select(expected.column_names)
    ) == normalize_rows(expected)
    assert latest.read().drop("dropped_rows").subtract(orders).isEmpty()
    assert normalize_rows(latest.keyless.read()) == normalize_rows(
        orders.filter("o_orderkey IS NULL")
    )


def test_a_merge_leaves_months_without_its_keys_alone(spark, tmp_path):
    loads = [(1, 1), (2, 2), (2, 3), (3, 3)]
    rows = [(key, datetime(2025, month, 9)) for key, month in loads]
    orders = make_df(spark, "id int, loaded_at timestamp_ntz", rows)
    latest = LatestRecordsTable(spark, str(tmp_path), ["id"], "loaded_at")
    latest.merge_month(orders, date(2025, 1, 1))
    january = set(latest.read().inputFiles())
    latest.merge_all(orders.filter("id > 1"))
    assert normalize_rows(latest.read()) == [
        (*rows[0], 0),
        (*rows[2], 1),
        (*rows[3], 0),
    ]
    assert january and january < set(latest.read().inputFiles())


def test_a_day_moves_when_its_verdict_changes(spark, tmp_path):
    def load(day: int, bad: int, good: int):
        rows = [(datetime(2025, 6, day), n < bad) for n in range(bad + good)]
        return make_df(spark, "loaded_at timestamp_ntz, is_bad boolean", rows)

    gate = LoadQualityGate(spark, str(tmp_path), "loaded_at")
    gate.admit(
        load(1, 1, 19).union(load(2, 1, 18)).union(load(3, 0, 5)), F.col("is_bad"), 5
    )
    assert (gate.published.read().count(), gate.held.read().count()) == (25, 19)
    gate.admit(load(1, 2, 0).union(load(2, 0, 7)), F.col("is_bad"), Decimal("5.0"))
    assert gate.published.partitions() == ["2025-06-02", "2025-06-03"]
    assert (gate.published.read().count(), gate.held.read().count()) == (12, 2)
    assert [row[-1] for row in normalize_rows(gate.verdicts.read())] == [
        "KO",
        "OK",
        "OK",
    ]


def test_many_small_loads_equal_one_full_scan(
    spark, awkward_dir, inputs, tmp_path, crash_at
):
    def apply(month: int) -> None:
        in_month = F.month("loaded_at") == month
        new = (inputs[name].filter(in_month) for name in ("raw_orders", "raw_customer"))
        IncrementalScan(spark, str(tmp_path), repairs.ORDER_CHECKS).apply(
            str(month), *new
        )

    apply(3)
    crash_at("changes")
    with pytest.raises(ConnectionError):
        apply(7)
    for month in (1, 2, 3, 5, 6, 7):
        apply(month)
    measures = IncrementalScan(spark, str(tmp_path), repairs.ORDER_CHECKS).measures()
    stages = normalize_rows(run_reference_sql("incremental_scan", awkward_dir))
    full = [row[1:] for row in stages if row[0] == "updated"]
    assert normalize_rows(measures.filter("load = '7'").drop("load")) == full


def test_an_interrupted_compaction_loses_no_row(
    spark, awkward_dir, inputs, tmp_path, crash_at
):
    retail.create_seeded_store(inputs, tmp_path, "result_history").history.create()
    crash_at("result_history")
    with pytest.raises(ConnectionError):
        monitoring.compact_result_history(spark, awkward_dir, tmp_path)
    assert normalize_rows(
        read_stored_table(spark, tmp_path, "result_history")
    ) == normalize_rows(inputs["result_history"])
    kept = monitoring.compact_result_history(spark, awkward_dir, tmp_path)
    archive = read_stored_table(spark, tmp_path, "result_archive")
    assert not archive.isEmpty()
    assert normalize_rows(kept.union(archive)) == normalize_rows(
        inputs["result_history"]
    )


def test_retiring_changes_only_two_columns(spark, awkward_dir, inputs, tmp_path):
    result = governance.retire_superseded_testcases(spark, awkward_dir, tmp_path).drop(
        "is_retired"
    )
    catalogue = read_stored_table(spark, tmp_path, "testcases")
    assert normalize_rows(catalogue.select(result.columns)) == normalize_rows(result)
    changed = result.columns[1:]
    assert normalize_rows(catalogue.drop(*changed)) == normalize_rows(
        inputs["testcases"].drop(*changed)
    )


def test_filling_comments_overwrites_none(spark, awkward_dir, inputs, tmp_path):
    filled = governance.fill_column_comments(spark, awkward_dir, tmp_path).collect()
    before = inputs["warehouse_columns"]
    after = read_stored_table(spark, tmp_path, "warehouse_columns")
    assert normalize_rows(after.drop("column_comment")) == normalize_rows(
        before.drop("column_comment")
    )
    replaced = [row.column_comment for row in before.exceptAll(after).collect()]
    assert len(replaced) == sum(row.filled_rows for row in filled) and not any(replaced)
