import json
import os

import pytest

from tablewarden import cli
from tablewarden.sources.inputs import TableFolder
from tests.support import make_df

TABLE = {"schema_name": "SHOP", "table_name": "ITEMS"}
RULE = {**TABLE, "column_name": "ID", "rule_sql": "{column} < 0"}
METRICS = [{"met_idf": code, "met_type": code} for code in ("EXH", "UNI", "TRA")]


@pytest.fixture
def project(spark, tmp_path):
    """Return a function that writes a minimal project to a single folder and runs it via the CLI."""
    make_df(spark, "id int", [(1,), (1,), (2,)]).write.parquet(
        str(tmp_path / "items.parquet")
    )

    def run_project(
        *options: str, rule: dict = RULE, name: str = "shop", **manifest_overrides: str
    ) -> int:
        project_fields = {
            "project_name": "shop",
            "project_version": "1",
            "target_schema": "SHOP",
        }
        project_fields |= manifest_overrides
        columns = [{"column_name": "ID", "is_pk": True}]
        definitions = {
            "manifests": [
                {
                    **project_fields,
                    "validations": [{"validation_id": "sign", "targets": [rule]}],
                }
            ],
            "declared_tables": [
                {**project_fields, **TABLE, "table_no": 1, "cols": columns}
            ],
            "metric_catalog": METRICS,
        }
        for table, rows in definitions.items():
            (tmp_path / f"{table}.json").write_text(json.dumps(rows, indent=2))
        folder_args = ["--inputs", str(tmp_path), "--tables", str(tmp_path)]
        return cli.main(
            [
                "run",
                name,
                *folder_args,
                "--run-time",
                "2026-01-05T09:00+01:00",
                *options,
            ]
        )

    return run_project


def test_run_results_are_available_to_report_queries(spark, project, tmp_path, capsys):
    assert project("--stop-after", "generate") == cli.EXIT_SUCCESS
    assert project() == cli.EXIT_SUCCESS
    assert "2 OK, 2 KO, 0 NOT_EVALUATED, 0 ERROR" in capsys.readouterr().out
    assert project("--strict") == cli.EXIT_CHECKS_FAILED

    output_path = str(tmp_path / "status")
    query_args = [
        "query",
        "latest_status",
        "--data",
        str(tmp_path),
        "--run-time",
        "2026-01-07",
    ]
    assert cli.main([*query_args, "--save", output_path]) == cli.EXIT_SUCCESS
    rows = spark.read.parquet(output_path).collect()
    assert [(row.days_idle, row.last_run_at.hour) for row in rows] == [(2, 8)] * 4
    assert cli.main([*query_args, "--project", "shop"]) == cli.EXIT_ERROR


def test_run_summary_excludes_other_projects_with_same_timestamp(
    project, tmp_path, capsys
):
    other_result = {"res_id_testcase": "x", "res_date_execution": "2026-01-05T08:00:00"}
    (tmp_path / "result_history.json").write_text(
        json.dumps({**other_result, "res_resultat": "ERROR"})
    )
    assert project(rule={**RULE, "column_name": "GONE"}) == cli.EXIT_SUCCESS
    stdout = capsys.readouterr().out
    assert "1 rule targets match no declared column" in stdout
    assert "1 OK, 2 KO, 0 NOT_EVALUATED, 0 ERROR" in stdout


def test_run_fails_on_null_bound(project, capsys):
    assert project(rule={**RULE, "has_max": True}) == cli.EXIT_ERROR
    assert "null_bound" in capsys.readouterr().out


def test_run_fails_when_no_checks_execute(project, capsys):
    assert project(logical_schema="ELSEWHERE") == cli.EXIT_ERROR
    assert "Nothing was checked" in capsys.readouterr().out


def test_run_rejects_unknown_project(project):
    assert project(name="nobody") == cli.EXIT_ERROR


def test_report_files_are_published(spark, tmp_path):
    entry = {
        "attributes": {"TST_IDF": "TC_1"},
        "outcome": "warn",
        "diagnostics": {"value": 4},
    }
    (tmp_path / "results.json").write_text(json.dumps({"checks": [entry]}))
    assert (
        cli.main(["publish", str(tmp_path), "--store", str(tmp_path / "store")])
        == cli.EXIT_SUCCESS
    )
    [row] = TableFolder(spark, str(tmp_path / "store"))["result_history"].collect()
    assert (row.res_id_testcase, row.res_valeur_mesuree, row.res_resultat) == (
        "TC_1",
        4.0,
        "KO",
    )


def test_same_file_name_with_new_mtime_is_published_as_new_report(spark, tmp_path):
    report_path = tmp_path / "results.json"
    store_path = str(tmp_path / "store")
    for mtime in (1_750_000_000, 1_750_086_400):
        report_path.write_text('{"checks": []}')
        os.utime(report_path, (mtime, mtime))
        cli.main(["publish", str(tmp_path), "--store", store_path])
    assert TableFolder(spark, store_path)["report_accounts"].count() == 2


def test_list_prints_available_queries(capsys):
    assert cli.main(["list"]) == cli.EXIT_SUCCESS
    assert "quality_scorecard" in capsys.readouterr().out
