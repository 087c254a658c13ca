"""Small cases whose expected rows were worked out by hand, independently of any SQL."""

from datetime import date, datetime, timedelta

import pytest

from tablewarden.operators.loads import compute_daily_volumes
from tablewarden.queries import governance, monitoring
from tests.support import make_df, normalize_rows, write_tables

METRICS = [{"met_idf": code, "met_type": code} for code in ("EXH", "INT", "VAL", "ODD")]


def make_june_datetime(day: int) -> datetime:
    return datetime(2025, 6, day)


def manifest(name: str = "shop", **overrides) -> dict:
    return {
        "project_name": name,
        "project_version": "2",
        "target_schema": name.upper(),
        **overrides,
    }


def version(version_id: int, name: str = "shop", label: str | None = None) -> tuple:
    return (
        version_id,
        name,
        label or str(version_id),
        None,
        None,
        name.upper(),
        make_june_datetime(10 * min(version_id, 3)),
    )


def check(
    tst_idf: str, dbv_idf: int | None = 2, high: float | None = 0.0, **overrides
) -> dict:
    defaults = {
        "idf": tst_idf,
        "nom_test": tst_idf,
        "table_cible": "SHOP.T",
        "champ_cible": "C",
        "idf_metrique": "EXH",
        "type": "AUTO_GENERER",
        "seuil_borne_inferieure": 0.0,
        "seuil_borne_superieure": high,
        "id_dbml_version": dbv_idf,
    }
    return {f"tst_{name}": value for name, value in (defaults | overrides).items()}


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query, **tables):
        default_tables = {
            "manifests": [manifest()],
            "schema_versions": [version(1), version(2)],
            "metric_catalog": METRICS,
        }
        return query(
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), default_tables | tables),
        )

    return run_query


def test_version_diff_skips_versions_without_testcases(run):
    testcases = [
        *(
            check(f"old {name}", 1, champ_cible=name)
            for name in ("same", "gone", "moved")
        ),
        check("respelt", 3, champ_cible=" SA ME"),
        check("new", 3, champ_cible=None),
        check("unbounded", 3, high=None, champ_cible="moved"),
    ]
    versions = [version(1), version(2), version(3)]
    assert normalize_rows(
        run(governance.version_diff, testcases=testcases, schema_versions=versions)
    ) == [
        (3, "SHOP.T", "", "EXH", 1, "added"),
        (3, "SHOP.T", "GONE", "EXH", 1, "removed"),
        (3, "SHOP.T", "MOVED", "EXH", 1, "bounds_changed"),
    ]


def test_results_on_outdated_versions(run):
    outcomes = {5: "KO", 19: "KO", 20: "KO", 25: "OK"}
    result_df = run(
        monitoring.results_on_outdated_versions,
        testcases=[check("old", 1), check("new", 2), check("legacy", None)],
        result_history=[
            (name, make_june_datetime(day), None, outcome)
            for name in ("old", "new", "legacy", "deleted")
            for day, outcome in outcomes.items()
        ],
    )
    assert normalize_rows(result_df) == [
        (1, 2, 2, 1, 1, make_june_datetime(20), make_june_datetime(25))
    ]


def test_audit_declared_models(run):
    def make_declared_table(
        table_id: int, name: str, cols: list[tuple], refs: list[tuple] = ()
    ) -> tuple:
        padded_cols = [(*col, None, None) for col in cols]
        return (
            table_id,
            "shop",
            "S",
            name,
            padded_cols,
            [(child_cols, "s", *parent) for child_cols, *parent in refs],
        )

    references = [
        (["ref"], "p", ["id"]),
        (["ref"], "nowhere", ["id"]),
        (["ref", "text"], "p", ["id"]),
        ([], "p", []),
        (["REF"], "p", ["id"]),
        (["text"], "p", ["name"]),
        (["text"], "p", ["id"]),
    ]
    tables = [
        make_declared_table(
            1, "P", [("id", "decimal(9, 3)", True), ("name", "text", False)]
        ),
        make_declared_table(
            2, "C", [("ref", "DECIMAL(9,3)", None), ("text", "text", False)], references
        ),
        make_declared_table(
            3, "P", [("other", "int", True), ("a-b", "int", False), (None, "int", True)]
        ),
    ]
    result_df = run(governance.audit_declared_models, declared_tables=tables).drop(
        "project_name"
    )
    assert normalize_rows(result_df) == [
        (2, "bad_arity", 2),
        (2, "no_key", 1),
        (2, "parent_not_key", 1),
        (2, "type_mismatch", 1),
        (2, "unknown_column", 1),
        (2, "unknown_parent", 1),
        (3, "bad_name", 1),
    ]


def test_daily_volumes_flag_missed_low_and_high_loads(spark):
    daily_counts = [4] * 28 + [0, 2, 3, 6, 7, 9]
    start = datetime(2025, 3, 1, 18)
    rows = [
        (start + timedelta(day),)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    result_df = compute_daily_volumes(
        make_df(spark, "at timestamp_ntz", rows), "at", date(2025, 4, 3)
    )
    assert [row[1:] for row in sorted(result_df.collect())[27:]] == [
        (4, None, "unknown", 6),
        (0, 4, "missed", 30),
        (2, 4, "low", 6),
        (3, 4, "normal", 6),
        (6, 4, "normal", 6),
        (7, 4, "high", 6),
    ]
