"""Streams fed in shuffled pieces, stopped, and made to crash end up like a single pass."""

import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewarden.queries import streams
from tablewarden.queries.retail import tables
from tablewarden.sources import files, stored
from tablewarden.sources.stored import StoredTable
from tablewarden.streaming import changes
from tablewarden.streaming.results import FailureAlerts
from tablewarden.streaming.rows import QuarantineRouter
from tests.support import (
    make_arrow_table,
    list_data_files,
    normalize_rows,
    run_reference_sql,
)

STREAM_SOURCE_TABLES = {
    streams.stream_publish_results: ["scan_reports"],
    streams.stream_row_checks: ["raw_lineitem"],
    streams.stream_duplicate_keys: ["raw_orders"],
    streams.stream_quarantine_orders: ["raw_orders"],
    streams.stream_late_parents: ["raw_lineitem", "raw_orders"],
    streams.stream_failure_alerts: ["result_history"],
}
NUM_BATCHES = 3


def create_landing_folder(source: str, target: Path, streamed: list[str]) -> str:
    """A copy of the tables in which the streamed ones are still empty directories."""
    shutil.copytree(
        source, target, ignore=lambda *_: [f"{name}.parquet" for name in streamed]
    )
    for name in streamed:
        (target / f"{name}.parquet").mkdir()
    return str(target)


def write_input_batch(
    source: str, target: str, streamed: list[str], piece: int
) -> None:
    for name in streamed:
        table = pq.read_table(f"{source}/{name}.parquet")
        order = random.Random(name).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(order[piece::NUM_BATCHES]),
            f"{target}/{name}.parquet/{piece}.parquet",
        )


@pytest.mark.parametrize("query", STREAM_SOURCE_TABLES)
def test_pieces_crashes_and_restarts_dont_matter(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    landing = create_landing_folder(
        awkward_dir, tmp_path / "landing", STREAM_SOURCE_TABLES[query]
    )
    output = tmp_path / "output"
    monkeypatch.setattr(changes, "BATCHES_PER_FOLD", 2)
    monkeypatch.setattr(stored, "_FOLDERS_PER_TIER", NUM_BATCHES)
    assert query(spark, landing, output).isEmpty()
    create_text, crashed = files.create_text, set()

    def crash_once_after_each_table(spark, path, text):
        create_text(spark, path, text)
        if Path(path).parent not in crashed:
            crashed.add(Path(path).parent)
            raise ConnectionError(path)

    for piece in range(NUM_BATCHES):
        write_input_batch(awkward_dir, landing, STREAM_SOURCE_TABLES[query], piece)
        if piece == 1:
            monkeypatch.setattr(files, "create_text", crash_once_after_each_table)
        while True:
            try:
                result = query(spark, landing, output)
                break
            except StreamingQueryException as failure:
                assert "ConnectionError" in str(failure)

    assert crashed
    assert normalize_rows(result) == normalize_rows(
        run_reference_sql(query.__name__, awkward_dir)
    )
    if query is streams.stream_publish_results:
        history = StoredTable(spark, f"{output}/result_history").read()
        assert normalize_rows(history) == normalize_rows(
            run_reference_sql("publish_results", awkward_dir)
        )
        accounts = StoredTable(spark, f"{output}/report_stream/report_accounts").read()
        assert normalize_rows(accounts) == normalize_rows(
            run_reference_sql("load_report_folder", awkward_dir)
        )
    if query is streams.stream_quarantine_orders:
        routed = QuarantineRouter(spark, str(output)).table.read().drop("reasons")
        assert normalize_rows(routed) == normalize_rows(
            tables(spark, awkward_dir)["raw_orders"]
        )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_duplicate_keys,
        streams.stream_late_parents,
        streams.stream_failure_alerts,
    ],
)
def test_one_new_row_writes_only_a_few(spark, small_dir, tmp_path, query):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    for name in STREAM_SOURCE_TABLES[query]:
        (landing / f"{name}.parquet").mkdir(parents=True)
        shutil.copyfile(
            f"{small_dir}/{name}.parquet", landing / f"{name}.parquet/0.parquet"
        )
    assert query(spark, str(landing), output).count() > 20
    before = list_data_files(output)
    name = STREAM_SOURCE_TABLES[query][0]
    row = pq.read_table(f"{small_dir}/{name}.parquet").drop_null()[:1]
    pq.write_table(row, landing / f"{name}.parquet/1.parquet")
    query(spark, str(landing), output)
    assert (
        sum(
            pq.read_metadata(path).num_rows for path in list_data_files(output) - before
        )
        <= 3
    )


def test_state_stores_suit_their_state_and_the_session_keeps_its_settings(
    spark, awkward_dir, tmp_path
):
    before = spark.conf.getAll
    streams.stream_row_checks(spark, awkward_dir, tmp_path / "hours")
    streams.stream_duplicate_keys(spark, awkward_dir, tmp_path / "keys")
    hours, keys = (tmp_path / name / "checkpoint/state/0" for name in ("hours", "keys"))
    assert [len(list(state.glob("[0-9]*"))) for state in (hours, keys)] == [4, 8]
    assert list(keys.rglob("*.sst"))
    assert spark.conf.getAll == before


def test_results_in_order_need_no_earlier_ones(
    spark, awkward_dir, tmp_path, monkeypatch
):
    landing = create_landing_folder(
        awkward_dir, tmp_path / "landing", ["result_history"]
    )
    history = pq.read_table(f"{awkward_dir}/result_history.parquet").sort_by(
        "res_date_execution"
    )
    read, tables_read = StoredTable.read, set()

    def noted_read(table, *partitions):
        tables_read.add(Path(table.path).name)
        return read(table, *partitions)

    monkeypatch.setattr(StoredTable, "read", noted_read)
    size = len(history) // 5
    for start in range(0, len(history), size):
        pq.write_table(
            history.slice(start, size), f"{landing}/result_history.parquet/{start}"
        )
        alerts = streams.stream_failure_alerts(spark, landing, tmp_path / "output")
    assert normalize_rows(alerts) == normalize_rows(
        run_reference_sql("stream_failure_alerts", awkward_dir)
    )
    assert (
        tmp_path / "output" / "result_log"
    ).exists() and "result_log" not in tables_read


def test_late_results_add_move_clear_and_withdraw_an_alert(spark, tmp_path):
    (tmp_path / "result_history.parquet").mkdir()
    alerts = FailureAlerts(spark, str(tmp_path / "alerts"), streak=3)
    stream = alerts.start(
        tables(spark, str(tmp_path)).stream("result_history"), "100 milliseconds"
    )

    def after(outcome: str, *days: int) -> list[tuple]:
        rows = [("check", datetime(2025, 6, day), None, outcome) for day in days]
        pq.write_table(make_arrow_table("result_history", rows), tmp_path / "draft")
        (tmp_path / "draft").rename(
            tmp_path / "result_history.parquet" / f"{days[0]}.parquet"
        )
        stream.processAllAvailable()
        found = alerts.table.read().collect()
        return [
            (row.raised_at.day, row.cleared_at and row.cleared_at.day) for row in found
        ]

    try:
        assert after("KO", 4, 8) == []
        assert after("KO", 6) == [(8, None)]
        assert after("KO", 2) == [(6, None)]
        assert after("OK", 20) == [(6, 20)]
        assert after("ERROR", 3) == [(6, 20)]
        assert after("OK", 10) == [(6, 10)]
        assert after("OK", 5) == []
    finally:
        stream.stop()
