"""Check the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tablewarden.jobs import importing
from tablewarden.operators import checks
from tablewarden.plans.declared import DeclaredModels
from tablewarden.queries import retail
from tablewarden.queries.index import all_queries
from tablewarden.session import BROADCAST_BYTES
from tablewarden.sources import sizes
from tests.support import normalize_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, tiny_dir):
    return retail.tables(spark, tiny_dir)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def get_shuffled_columns(plan: str) -> list[set[str]]:
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]


def test_table_rules_share_one_column_pruned_scan(inputs, plan_of):
    plan = plan_of(
        checks.count_rule_violations(inputs[retail.ORDERS], retail.RULES[retail.ORDERS])
    )
    assert get_scanned_columns(plan) == [
        {"o_orderstatus", "o_totalprice", "o_orderpriority"}
    ]
    assert "hashpartitioning" not in plan


def test_uniqueness_check_shuffles_partial_counts_once(inputs, plan_of):
    plan = plan_of(
        checks.check_uniqueness(inputs[retail.LINES], retail.KEYS[retail.LINES])
    )
    assert get_scanned_columns(plan) == [{"l_orderkey", "l_linenumber"}]
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_count") < plan.index("hashpartitioning")


def test_referential_integrity_check_uses_one_shuffle_and_no_join(inputs, plan_of):
    plan = plan_of(
        checks.check_referential_integrity(*retail.REFERENCES[0].ends(inputs))
    )
    assert get_scanned_columns(plan) == [{"l_orderkey"}, {"o_orderkey"}]
    assert "PushedFilters: [IsNotNull(l_orderkey)]" in plan
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


def test_sample_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(all_queries()["failed_row_samples"](spark, tiny_dir))
    assert "row_number(), 100, Partial" in plan


def test_reports_and_entries_are_each_parsed_once(spark, tiny_dir, plan_of):
    plan = plan_of(all_queries()["consolidate_results"](spark, tiny_dir))
    assert plan.count("from_json(") == 2 and "Python" not in plan


@pytest.mark.parametrize("name", ["discover_references"])
def test_plan_has_no_cartesian_or_nested_loop_join(spark, tiny_dir, plan_of, name):
    plan = plan_of(all_queries()[name](spark, tiny_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.usefixtures("as_if_huge")
def test_definitions_are_not_shuffled_for_numbering_or_counting(
    inputs, plan_of, monkeypatch, tmp_path
):
    pytest.importorskip("yaml")
    numbered_columns = set()
    original_number_rows = importing.number_rows

    def spy_number_rows(df: DataFrame, *args) -> DataFrame:
        numbered_columns.update(df.columns)
        return original_number_rows(df, *args)

    monkeypatch.setattr(importing, "number_rows", spy_number_rows)
    plan = plan_of(importing.import_deliveries(inputs["project_files"], str(tmp_path)))
    assert numbered_columns == {"folder_id", "project_name", "position"}
    shuffled_columns = set().union(*get_shuffled_columns(plan))
    assert "target_count" in shuffled_columns and "validations" not in shuffled_columns


def test_parsing_partition_count_scales_with_input_size(inputs, monkeypatch):
    files_df = inputs["project_files"]
    monkeypatch.setattr(sizes, "_PARSING_TASK_BYTES", sizes.input_bytes(files_df) // 50)
    assert sizes.repartition_by_size(files_df, "folder_id").rdd.getNumPartitions() == 50


def test_declared_tables_are_repartitioned_only_with_too_few_files(
    spark, awkward_dir, tmp_path, plan_of, monkeypatch
):
    folder = retail.tables(spark, awkward_dir)
    duplicated_df = folder["declared_tables"].union(folder["declared_tables"])
    columns = {}
    for num_files in (1, 2):
        duplicated_df.repartition(num_files).write.parquet(
            str(tmp_path / str(num_files))
        )
        tables_df = spark.read.parquet(str(tmp_path / str(num_files)))
        monkeypatch.setattr(
            sizes, "_SMALLEST_TASK_BYTES", sizes.input_bytes(tables_df) // 2
        )
        columns[num_files] = DeclaredModels(folder["manifests"], tables_df).columns
    assert get_shuffled_columns(plan_of(columns[1])) and not get_shuffled_columns(
        plan_of(columns[2])
    )
    assert normalize_rows(columns[1]) == normalize_rows(columns[2]) != []


def test_merge_preview_shuffles_only_history_of_reported_scans(
    spark, tiny_dir, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(all_queries()["result_merge_changes"](spark, tiny_dir))
    assert re.search(
        r"- Exchange \(\d+\)\n.*- Project .*\n.*- BroadcastHashJoin LeftSemi", plan
    )
    assert len(get_shuffled_columns(plan)) == 2 and "from_json" not in plan


def test_merge_preview_does_not_broadcast_timestamps_above_size_limit(
    spark, tiny_dir, plan_of, as_if_huge
):
    assert "Broadcast" not in plan_of(
        all_queries()["result_merge_changes"](spark, tiny_dir)
    )
