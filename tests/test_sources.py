from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablewarden.sources import files, scratch, stored
from tablewarden.sources.inputs import TableFolder
from tablewarden.sources.introspection import Constraints, declare_tables, list_columns
from tablewarden.sources.report_files import read_report_files, write_report_files
from tablewarden.sources.stored import StoredTable
from tests.support import list_data_files, make_df, normalize_rows

SCHEMA = "id int, day date, value string"
MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
SEED_ROWS = [(1, MONDAY, "a"), (2, TUESDAY, None)]


@pytest.fixture
def table(spark, tmp_path):
    seed_df = make_df(spark, SCHEMA, SEED_ROWS)
    return StoredTable(
        spark, str(tmp_path / "t"), SCHEMA, seed=seed_df, partition=F.col("day")
    )


def test_unmodified_table_reads_seed_without_writing(table, tmp_path):
    assert normalize_rows(table.read()) == SEED_ROWS
    assert normalize_rows(table.read([str(MONDAY)])) == SEED_ROWS[:1]
    assert not list_data_files(tmp_path)


def test_parquet_seed_is_referenced_and_only_changes_are_written(spark, tmp_path):
    make_df(spark, SCHEMA, SEED_ROWS).write.parquet(
        seed_path := str(tmp_path / "delivered files")
    )
    seed_df = spark.read.parquet(seed_path)
    path = str(tmp_path / "t")
    table = StoredTable(spark, path, SCHEMA, seed=seed_df, partition="day")
    table.create()
    table.upsert(make_df(spark, SCHEMA, [(1, MONDAY, "b")]), ["id", "day"])
    assert normalize_rows(StoredTable(spark, path).read()) == [
        (1, MONDAY, "b"),
        SEED_ROWS[1],
    ]
    assert spark.read.parquet(*map(str, list_data_files(path))).count() == 1
    assert files.get_backing_parquet_files(seed_df.filter("id = 1")) == []


def test_upsert_rewrites_only_changed_partitions(spark, table):
    table.create()
    snapshot_df = table.read()
    tuesday_files = table.read([str(TUESDAY)]).inputFiles()
    changes_df = make_df(
        spark, SCHEMA, [(1, MONDAY, None), (3, MONDAY, "c"), SEED_ROWS[1]]
    )
    table.upsert(changes_df, ["id", "day"])
    assert normalize_rows(table.read()) == [
        (1, MONDAY, None),
        SEED_ROWS[1],
        (3, MONDAY, "c"),
    ]
    assert table.read([str(TUESDAY)]).inputFiles() == tuesday_files
    assert normalize_rows(snapshot_df) == SEED_ROWS


def test_update_writes_only_changed_partitions(spark, table):
    table.create()
    tuesday_files = table.read([str(TUESDAY)]).inputFiles()
    updated_row = (1, MONDAY, "b")
    table.update(
        make_df(spark, SCHEMA, [updated_row, SEED_ROWS[1]]),
        make_df(spark, SCHEMA, [updated_row]),
    )
    assert normalize_rows(table.read()) == [updated_row, SEED_ROWS[1]]
    assert table.read([str(TUESDAY)]).inputFiles() == tuesday_files


def test_batch_append_is_idempotent_even_after_compaction(spark, table):
    batch_df = make_df(spark, SCHEMA, SEED_ROWS[:1])
    for batch_id in (0, 0, 1, 2, 3, 4, 4):
        table.append(batch_df, batch_id)
        assert StoredTable(spark, table.path).version == batch_id + 2
    StoredTable(spark, table.path).compact()
    assert table.partitions() == [str(MONDAY), str(TUESDAY)]
    assert table.append(batch_df, 4).isEmpty()
    assert normalize_rows(table.read()) == SEED_ROWS[:1] * 5 + SEED_ROWS
    assert len(table.read().inputFiles()) == 2


def test_repeated_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_FOLDERS_PER_TIER", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(10):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert normalize_rows(table.read()) == [(number,) for number in range(10)]
    assert len(table.read().inputFiles()) == 2


def test_exposed_table_reflects_latest_successful_commit(spark, table):
    table.expose("named")
    assert normalize_rows(spark.sql("FROM named")) == SEED_ROWS
    writer = StoredTable(spark, table.path, SCHEMA)
    writer.replace(make_df(spark, SCHEMA, SEED_ROWS[:1]))
    with pytest.raises(Exception, match="broken"):
        writer.replace(
            writer.read().withColumn("value", F.raise_error("broken").cast("string"))
        )
    assert normalize_rows(spark.sql("FROM named")) == SEED_ROWS[:1]


def test_noop_writes_create_no_commit(spark, table):
    table.create()
    table.upsert(make_df(spark, SCHEMA, SEED_ROWS), ["id", "day"])
    assert table.insert_missing(
        make_df(spark, SCHEMA, [(1, MONDAY, "other")]), ["id"]
    ).isEmpty()
    assert table.version == 1


def test_replace_with_empty_input_clears_partition(spark, table):
    table.replace(make_df(spark, SCHEMA, []), [str(MONDAY)])
    assert normalize_rows(table.read()) == SEED_ROWS[1:]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.create()
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("value", F.raise_error("broken").cast("string"))
        )
    assert normalize_rows(StoredTable(spark, table.path).read()) == SEED_ROWS


def test_replaced_folders_are_listed_but_not_removed(spark, table):
    table.create()
    assert table.obsolete_folders() == []
    table.replace(make_df(spark, SCHEMA, SEED_ROWS[:1]))
    [obsolete_folder] = table.obsolete_folders()
    assert spark.read.parquet(obsolete_folder).count() == 2


def test_existing_commit_file_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    files.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_table_folder_prefers_stored_table_over_source_file(spark, table, tmp_path):
    folder = TableFolder(spark, str(tmp_path), {"t": SCHEMA})
    assert "t" not in folder
    with pytest.raises(FileNotFoundError, match="no table t"):
        folder["t"]
    (tmp_path / "t.json").write_text('[{"id": 9,\n "value": "by hand"}]')
    assert normalize_rows(folder["t"]) == [(9, None, "by hand")]
    table.create()
    assert normalize_rows(folder["t"]) == SEED_ROWS


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = scratch.materialize(spark.range(3))
    assert all(str(checkpoint_dir) in path for path in unscoped_df.inputFiles())
    files_before = list_data_files(checkpoint_dir)
    with scratch.scratch_scope(spark):
        scratch.materialize(unscoped_df)
        assert list_data_files(checkpoint_dir) > files_before
    assert list_data_files(checkpoint_dir) == files_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_report_bodies_round_trip_through_files(spark, tmp_path):
    folder = tmp_path / "with space"
    bodies = {-1: '{"é": 1}\r\n', 2: None, 3: "\ufeff{}"}
    rows = [
        (report_id, datetime(2025, 6, 1), body) for report_id, body in bodies.items()
    ]
    write_report_files(make_df(spark, "scan_reports", rows), str(folder))
    file_contents = {path.name: path.read_bytes().decode() for path in folder.iterdir()}
    assert file_contents == {
        f"{report_id}.json": body or "" for report_id, body in bodies.items()
    }

    # Add synthetic bad inputs: a report with the wrong encoding and a non-report file.
    (folder / "4.json").write_bytes('{"é": 1}'.encode("latin-1"))
    (folder / "notes.txt").write_text("{}")
    reports = read_report_files(spark, str(folder)).collect()
    assert {row.report_id: row.body for row in reports} == {**bodies, 2: "", 4: None}
    assert all(row.received_at for row in reports)


def test_missing_report_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_report_files(spark, str(tmp_path / "nowhere"))


def test_schema_introspection_builds_column_lists_and_models(spark):
    owner_col = F.lit(None).cast("int").alias("owner", metadata={"comment": "Who"})
    orders_df = spark.range(1).select("id", owner_col)
    get_table = {"S.ORDERS": orders_df}.get
    assert normalize_rows(
        list_columns(spark, get_table, ["s.orders", "s.nowhere"])
    ) == [
        ("LIVE", "S", "ORDERS", "ID", 1, "bigint", "NO", None),
        ("LIVE", "S", "ORDERS", "OWNER", 2, "int", "YES", "Who"),
    ]
    constraints = {"s.orders": Constraints(["id"], {"owner": "s.people.id"})}
    assert tuple(declare_tables(spark, get_table, "shop", constraints).first()) == (
        *(1, "shop", "S", "ORDERS"),
        [("ID", "bigint", True, True, None), ("OWNER", "int", False, False, "Who")],
        [(["OWNER"], "S", "PEOPLE", ["ID"])],
    )
