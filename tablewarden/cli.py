"""Command-line interface. See `python -m tablewarden --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.times import as_utc
from tablewarden.jobs.importing import import_projects
from tablewarden.jobs.publishing import DeliveryLog, publish
from tablewarden.jobs.quality_run import LegacyFallbackDisabledError, QualityRun, Stage
from tablewarden.model import ERROR, KO, OUTCOMES
from tablewarden.plans.declared import declared_datasets, project_scope
from tablewarden.plans.screening import BLOCKING_VERDICTS
from tablewarden.queries.index import all_queries
from tablewarden.session import build_session
from tablewarden.sources.control import STATE_TABLES, ControlStore
from tablewarden.sources.inputs import (
    TableFolder,
    Warehouse,
    catalog_warehouse,
    folder_warehouse,
)
from tablewarden.sources.introspection import list_columns
from tablewarden.sources.report_files import read_report_files
from tablewarden.sources.scratch import scratch_scope

# Exit codes. argparse uses 2 for usage errors.
EXIT_SUCCESS = 0
EXIT_ERROR = 1
EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return EXIT_SUCCESS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        arguments.master, dict(arguments.conf)
    )
    with scratch_scope(spark):
        return arguments.action(spark, arguments)


def _import_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    try:
        projects = import_projects(spark, arguments.manifest, arguments.into)
    except (FileNotFoundError, ValueError) as exc:
        print(exc)
        return EXIT_ERROR
    print(f"Imported {', '.join(projects)} into {arguments.into}")
    return EXIT_SUCCESS


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    inputs = TableFolder(spark, arguments.inputs)
    project_filter = F.col("project_name") == arguments.project
    manifests = inputs["manifests"]
    manifest = manifests.filter(project_filter).select(project_scope(manifests)).first()
    if manifest is None:
        print(f"There is no manifest for project {arguments.project}")
        return EXIT_ERROR
    if arguments.tables:
        warehouse = folder_warehouse(spark, arguments.tables, manifest[0])
    else:
        warehouse = catalog_warehouse(spark)
    seeds = {name: inputs[name] for name in STATE_TABLES if name in inputs}
    declared_tables = inputs["declared_tables"].filter(project_filter)
    run = QualityRun(
        project=arguments.project,
        run_time=arguments.run_time or _utc_now(),
        store=ControlStore(spark, arguments.store or arguments.inputs, seeds),
        manifests=manifests,
        declared_tables=declared_tables,
        warehouse=warehouse,
        warehouse_columns=_list_model_columns(inputs, declared_tables, warehouse),
        allow_legacy=arguments.legacy,
        both_directions=not arguments.children_only,
    )
    print(f"Run of {run.project} at {run.run_time.isoformat()}, kept in {run.folder}")
    try:
        run.execute(Stage(arguments.stop_after), arguments.redo)
    except LegacyFallbackDisabledError as exc:
        print(exc)
        return EXIT_ERROR
    if unmatched_count := run.unmatched.read().count():
        print(
            f"{unmatched_count} rule targets match no declared column; see {run.unmatched.path}"
        )
    if Stage(arguments.stop_after) is Stage.GENERATE:
        return EXIT_SUCCESS
    return _summarize_run(run, arguments.strict)


def _summarize_run(run: QualityRun, strict: bool) -> int:
    skipped = run.plan.skipped.read()
    blockers = skipped.filter(F.col("verdict").isin(*BLOCKING_VERDICTS))
    if not blockers.isEmpty():
        print("Nothing was checked, because these testcases block the project:")
        blockers.select("tst_idf", "tst_nom_test", "verdict").show(truncate=False)
        return EXIT_ERROR
    if skipped_count := skipped.count():
        print(f"{skipped_count} testcases were skipped; see {run.plan.skipped.path}")
    if run.plan.checks().isEmpty():
        print("Nothing was checked, because the project has no testcase that can run")
        return EXIT_ERROR
    counts = dict(run.checked().groupBy("res_resultat").count().collect())
    print(", ".join(f"{counts.get(outcome, 0)} {outcome}" for outcome in OUTCOMES))
    return (
        EXIT_CHECKS_FAILED if strict and counts.keys() & {KO, ERROR} else EXIT_SUCCESS
    )


def _list_model_columns(
    inputs: TableFolder, declared_tables: DataFrame, warehouse: Warehouse
) -> DataFrame:
    if "warehouse_columns" in inputs:
        return inputs["warehouse_columns"]
    datasets = (
        row.dataset for row in declared_datasets(declared_tables).toLocalIterator()
    )
    return list_columns(inputs.spark, warehouse, datasets)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    folder = TableFolder(spark, arguments.store)
    seeds = (
        {"result_history": folder["result_history"]}
        if "result_history" in folder
        else {}
    )
    store = ControlStore(spark, arguments.store, seeds)
    log = DeliveryLog(spark, store.path)
    publish(read_report_files(spark, arguments.reports), store.history, log)
    print(f"Published. Every report is accounted for in {log.accounts.path}")
    return EXIT_SUCCESS


def _query_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    query = all_queries()[arguments.name]
    query_params = inspect.signature(query).parameters
    run_time = arguments.run_time or _utc_now()
    time_options = {"run_time": run_time, "today": run_time.date()}
    options = {
        name: value
        for name in ("output", "project")
        if (value := getattr(arguments, name))
    }
    if unsupported_options := options.keys() - query_params:
        print(f"{arguments.name} doesn't take {', '.join(sorted(unsupported_options))}")
        return EXIT_ERROR
    options |= {
        name: value for name, value in time_options.items() if name in query_params
    }
    result = query(spark, arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)
    return EXIT_SUCCESS


def _utc_now() -> datetime:
    return as_utc(datetime.now(UTC)).replace(microsecond=0)


def _parser() -> argparse.ArgumentParser:
    def utc_time(text: str) -> datetime:
        return as_utc(datetime.fromisoformat(text))

    def setting(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser = argparse.ArgumentParser(
        "tablewarden", description="Data-quality checks on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    parser.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    import_parser = subparsers.add_parser(
        "import", help="take in a YAML manifest and its DBML models"
    )
    import_parser.set_defaults(action=_import_command)
    import_parser.add_argument("manifest")
    import_parser.add_argument(
        "--into", required=True, help="folder for manifests, models and metrics"
    )

    run_parser = subparsers.add_parser(
        "run", help="derive, plan, run and publish one project's checks"
    )
    run_parser.set_defaults(action=_run_command)
    run_parser.add_argument("project")
    run_parser.add_argument(
        "--inputs", required=True, help="folder with manifests, models and metrics"
    )
    run_parser.add_argument(
        "--store", help="folder for the control tables; by default --inputs"
    )
    run_parser.add_argument(
        "--tables", help="folder with the tables to check; else Spark's catalog"
    )
    run_parser.add_argument(
        "--run-time", type=utc_time, help="by default now; give it again to resume"
    )
    run_parser.add_argument(
        "--stop-after", choices=[s.value for s in Stage], default=Stage.PUBLISH.value
    )
    run_parser.add_argument(
        "--redo", action="store_true", help="repeat stages that are done already"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="exit with 3 on any KO or ERROR"
    )
    run_parser.add_argument(
        "--children-only",
        action="store_true",
        help="derive no checks for childless parents",
    )
    run_parser.add_argument(
        "--no-legacy",
        dest="legacy",
        action="store_false",
        help="refuse unversioned testcases",
    )

    publish_parser = subparsers.add_parser(
        "publish", help="merge JSON report files into the history"
    )
    publish_parser.set_defaults(action=_publish)
    publish_parser.add_argument("reports", help="folder with one report per file")
    publish_parser.add_argument(
        "--store", required=True, help="folder with the control tables"
    )

    query_parser = subparsers.add_parser(
        "query", help="run one of the ready-made jobs and reports"
    )
    query_parser.set_defaults(action=_query_command)
    query_parser.add_argument("name", choices=list(all_queries()), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder for what a job stores; else it is discarded"
    )
    query_parser.add_argument("--project")
    query_parser.add_argument(
        "--run-time", type=utc_time, help="the moment to run for; by default now"
    )
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, help="rows to print if it isn't saved"
    )

    subparsers.add_parser(
        "list", help="name and describe the ready-made jobs and reports"
    )
    return parser
