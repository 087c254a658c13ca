"""Small tables sampled from edge-case values, so that nulls, ties and key collisions are common.

All data, including the malformed descriptions and report bodies, is synthetic.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

DAYS = [None, date(2025, 3, 1), date(2025, 3, 2), date(2025, 6, 30), date(9999, 12, 31)]
AMOUNTS = [
    None,
    *map(Decimal, ("-0.50", "0.00", "0.05", "1.00", "1.01", "20.00", "9999999999.99")),
]
RATES = [None, *map(Decimal, ("-0.01", "0.00", "0.00", "0.05", "0.05", "1.00", "1.01"))]
TEXTS = [None, "", " ", "plain", "Plain", "naïve;", "\U0001f600" * 3, "～", "x" * 300]
BOUNDS = [0.0] * 5 + [-1.0, 0.5, 1.0, 50.0]

# Month boundaries, and times in the DST gap of the test session's time zone.
LOAD_TIMES = [
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 1),
    datetime(2025, 3, 8, 2, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 5, 31, 12),
    datetime(2025, 6, 1),
    datetime(2025, 7, 1, 3),
]
RUN_TIMES = [
    datetime(2025, 5, 24, 23, 59, 30) + timedelta(hours=9 * n) for n in range(24)
] + [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 1),
    datetime(2025, 6, 1, 0, 0, 20),
    datetime(2025, 7, 1, 6),
]

PROJECTS = {
    "retail": "RETAIL",
    "shop": "SHOP",
    "twin": "SHOP",
    "Zone": "sch_ref_zone",
    "deep": "DB.DEEP",
    "padded": " shop\t",
    "émigré": "zone",
    "blank": "",
    "void": None,
}
SCHEMAS = ["SHOP", "SHOP", "shop", "ZONE", "DB.DEEP", "", None]
TABLES = ["A", "a", "B", "C", "D", "SHOP.A", "E F"]
COLUMNS = [
    "ID",
    "ID",
    "id",
    "CODE",
    "b",
    "unit price",
    " ID",
    "libellé",
    "L" * 270,
    None,
]
METRICS = [
    ("M1", "Complétude", None),
    ("M0", None, " exh\n"),
    ("M2", "UNICITÉ", "TRA"),
    ("M3", "TRAÇABILITÉ", ""),
    ("M4", "Intégrité", "fk"),
    ("M5", "tracabilite", None),
    ("M6", "x", "VAL_FORMAT"),
    ("MET_VAL_SIGN", "Règle", None),
]
RETAIL_MODEL = {
    "RAW_CUSTOMER": (["C_CUSTKEY"], ["c_name", "C_PHONE", "C_NATIONKEY", "C_TIER"]),
    "raw_orders": (["O_ORDERKEY"], ["O_CUSTKEY", "O_TOTALPRICE", "O_COMMENT"]),
    "RAW_LINEITEM": (["L_ORDERKEY", "L_LINENUMBER"], ["L_SHIPDATE", "L_COMMENT"]),
    "RAW_PART": (["P_PARTKEY"], []),
}
RETAIL_REFERENCES = {
    "RAW_CUSTOMER": ("C_NATIONKEY", "NATION", "N_NATIONKEY"),
    "raw_orders": ("O_CUSTKEY", "RAW_CUSTOMER", "C_CUSTKEY"),
    "RAW_LINEITEM": ("L_ORDERKEY", "RAW_ORDERS", "O_ORDERKEY"),
    "RAW_PART": ("P_PARTKEY", "RAW_LINEITEM", "L_LINENUMBER"),
}
RETAIL_RULES = [
    ("RAW_CUSTOMER", "C_PHONE", "NOT REGEXP_LIKE({column}, '[0-9]+|x')"),
    ("RAW_ORDERS", "O_TOTALPRICE", "{column} <= 0 OR {column} > 10"),
    ("RAW_ORDERS", "O_COMMENT", "{column} LIKE '%;%'"),
    ("RAW_ORDERS", "O_COMMENT", "CAST({column} AS INT) > 0"),
    ("RAW_ORDERS", "O_CUSTKEY", "{column} IN (1,"),
    ("RAW_LINEITEM", "L_SHIPDATE", "{column} > l_receiptdate"),
    ("RAW_LINEITEM", "L_SHIPDATE", "{column} > L_NOWHERE"),
]


def tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    testcases = _generate_testcases(rng)
    testcase_ids = [row[0] for row in testcases]
    return {
        **_generate_retail_tables(rng),
        "manifests": _generate_manifests(rng),
        "declared_tables": _generate_declared_tables(rng),
        "warehouse_columns": _generate_warehouse_columns(rng),
        "metric_catalog": METRICS,
        "schema_versions": _generate_versions(rng),
        "testcases": testcases + _build_edited_testcases(),
        "result_history": _generate_history(rng, testcase_ids),
        "scan_reports": _generate_reports(rng, testcase_ids),
    }


def _rows(rng: random.Random, count: int, *pools) -> list[tuple]:
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]


def _random_list(rng: random.Random, make_item, max_size: int) -> list | None:
    """Generate a list that may be null, be empty or contain nulls."""
    if rng.random() < 0.08:
        return None
    return [
        None if rng.random() < 0.08 else make_item()
        for _ in range(rng.randint(0, max_size))
    ]


def _generate_retail_tables(rng: random.Random) -> dict[str, list]:
    def keys(count: int) -> list:
        return [None, -1, 1, 1, 1, 2**40, *range(count)]

    phones = [None, "", "12 (3)+-", "123", "123\n", "１２", "x", "12x"]
    codes = [None, "", "O", "F", "o", "1-URGENT", "BUILDING"]
    nations, stock = [None, 0, 1, 9], [None, -1, 5]
    data = {
        "raw_customer": _rows(
            rng,
            25,
            keys(20),
            TEXTS,
            [None],
            nations,
            phones,
            AMOUNTS,
            codes,
            TEXTS,
            LOAD_TIMES,
        ),
        "raw_orders": _rows(
            rng,
            70,
            keys(50),
            keys(24),
            codes,
            AMOUNTS,
            DAYS,
            codes,
            TEXTS,
            [0],
            TEXTS,
            LOAD_TIMES,
        ),
        "raw_lineitem": _rows(
            rng,
            160,
            *(
                keys(60),
                keys(12),
                keys(12),
                [None, 1, 2, 3, 4],
                AMOUNTS,
                AMOUNTS,
                RATES,
                RATES,
            ),
            *(codes, ["O"], DAYS, DAYS, DAYS, [None], codes, TEXTS, LOAD_TIMES),
        ),
        "raw_partsupp": _rows(
            rng, 14, keys(12), keys(12), stock, AMOUNTS, TEXTS, LOAD_TIMES
        ),
    }
    data["raw_partsupp"] += _rows(
        rng, 12, [1], keys(12), [5], AMOUNTS[2:], TEXTS, LOAD_TIMES
    )
    with_duplicates = {name: rows + rows[:5] for name, rows in data.items()}
    return {
        **with_duplicates,
        "nation": [(0, "A", 0), (1, "B", 7), (2, "C", None)],
        "region": [(0, "R")],
    }


def _generate_manifests(rng: random.Random) -> list[tuple]:
    numbers = [
        None,
        "",
        "2",
        "\xa0+3\t",
        "-.5",
        "1.",
        "1e2",
        "1e999",
        "NaN",
        "1,5",
        "9" * 20,
        "1d",
    ]
    dates = [
        None,
        "2030-01-31",
        "2030-1-31",
        "2025-02-30",
        "2030-01-31\n",
        "0000-01-01",
    ]

    def make_target() -> tuple:
        sql = [None, "", "{column} < 0", " a;\nb "]
        bounds = [None, 0.0, 5.0]
        flags = [None, True, False]
        return _rows(
            rng, 1, SCHEMAS, [*TABLES, None], COLUMNS, sql, bounds, bounds, flags, flags
        )[0]

    def make_rule() -> tuple:
        rule_ids = [None, "", "sign", "SIGN", " new ", "other"]
        return *_rows(rng, 1, rule_ids, TEXTS, TEXTS, TEXTS)[0], _random_list(
            rng, make_target, 25
        )

    retail_rules = [
        (f"rule_{n}", "A rule", None, None, [("RETAIL", *rule, 0.0, 3.0, True, True)])
        for n, rule in enumerate(RETAIL_RULES)
    ]
    rows = [("retail", "1", "RETAIL", None, None, None, retail_rules)]
    for project, schema in list(PROJECTS.items())[1:]:
        settings = _rows(
            rng, 1, numbers, numbers, TEXTS, numbers, numbers, dates, dates
        )[0]
        rows.append(
            (project, "1", schema, "", None, settings, _random_list(rng, make_rule, 6))
        )
    return rows


def _generate_declared_tables(rng: random.Random) -> list[tuple]:
    flags = [None, True, False]
    types = [None, "int", "VARCHAR (3)", "varchar(5)", "varchar"]

    def make_column() -> tuple:
        return _rows(rng, 1, COLUMNS, types, flags, flags, TEXTS)[0]

    def make_foreign_key() -> tuple:
        child_columns, parent_columns = (
            _random_list(rng, lambda: rng.choice(COLUMNS), 3) for _ in range(2)
        )
        return (
            child_columns,
            rng.choice(SCHEMAS),
            rng.choice([*TABLES, None]),
            parent_columns,
        )

    rows = []
    for name, (primary_key, other_columns) in RETAIL_MODEL.items():
        columns = [
            (c, rng.choice(types[2:4]), c in primary_key, True, None)
            for c in primary_key + other_columns
        ]
        child_column, parent_table, parent_column = RETAIL_REFERENCES[name]
        foreign_keys = [([child_column], "RETAIL", parent_table, [parent_column])]
        rows.append(("retail", "RETAIL", name, columns, foreign_keys))
    projects = [*list(PROJECTS)[1:], "shop", "shop", "unlisted"]
    for table_key in _rows(rng, 70, projects, SCHEMAS, TABLES):
        columns = _random_list(rng, make_column, 7)
        rows.append(
            (
                *table_key,
                columns,
                _random_list(rng, make_foreign_key, rng.choice([1, 1, 4])),
            )
        )
    return [
        (row_id, *row) for row_id, row in zip(rng.sample(range(999), len(rows)), rows)
    ]


def _generate_warehouse_columns(rng: random.Random) -> list[tuple]:
    catalogs = ["LIVE", "LIVE", "MIRROR"]
    types = ["INT", "varchar( 3)"]
    non_retail_rows = _rows(
        rng,
        90,
        catalogs,
        SCHEMAS[:5],
        [*TABLES[:4], "Z"],
        COLUMNS[:-1],
        [1],
        types,
        ["NO"],
        TEXTS,
    )
    retail_pools = ["RETAIL"], ["RAW_ORDERS"], ["O_ORDERKEY", "O_CUSTKEY", "o_comment"]
    return non_retail_rows + _rows(
        rng, 8, catalogs, *retail_pools, [1], types, ["NO"], TEXTS[:4]
    )


def _generate_versions(rng: random.Random) -> list[tuple]:
    projects = ["shop", "shop", "shop", "twin", "deep", "void", "", None]
    rows = []
    for project, version, created_at in _rows(
        rng, 18, projects, "0111", RUN_TIMES[::5]
    ):
        schema = PROJECTS.get(project) or rng.choice(["", None])
        rows.append((len(rows), project, version, None, None, schema, created_at))
    return rows


def _generate_testcases(rng: random.Random) -> list[tuple]:
    descriptions = [
        None,
        "sur shop.b.id de référence",
        "Lien\nSUR\xa0 SHOP.A.ID\tDE REFÉRENCE, sur X.Y.Z de reference",
        "ésur A.B.C de référence",
        "sur A.B.C de références",
        "sur A.B de référence",
        "sur A.B.C.D de référence",
        "RULE_SQL: \n",
        "rule_sql: x",
        "a RULE_SQL:\t{column} < 0;\nRULE_SQL: y ",
    ]
    end_dates = [
        None,
        None,
        date(2025, 6, 1),
        date(2025, 7, 1),
        date(2025, 7, 2),
        date(2099, 1, 1),
    ]

    def generate_rows(
        count: int, targets: list, columns: list, bounds: list, versions: list
    ) -> list:
        metrics = [metric[0] for metric in METRICS] + ["GONE", None]
        types = ["AUTO_GENERER"] * 8 + ["auto_generer", None]
        return _rows(
            rng,
            count,
            *([None, "name"], [1], targets, columns, metrics, types, descriptions),
            *(
                [None, 0.0, 0.5, 2.0],
                bounds,
                bounds,
                ["J"],
                [None],
                DAYS,
                DAYS,
                end_dates,
                versions,
            ),
        )

    edge_case_targets = ["SHOP.A", "SHOP.B", "SHOP. a ", "shop.A", "SHOP.", "SHOP"]
    edge_case_targets += ["DB.DEEP.A", ".A", " ", None]
    edge_case_columns = [*COLUMNS, "", "\xa0", " id ,, code\n", " , "]
    retail_targets = ["RETAIL.RAW_ORDERS", "RETAIL. raw_orders", "RETAIL.REGION"]
    rows = (
        generate_rows(
            300,
            edge_case_targets,
            edge_case_columns,
            [*BOUNDS, None],
            [None, None, 99, *range(0, 18, 2), 3],
        )
        + generate_rows(
            90, ["ZONE.A", "ZONE.B", "ZONE. b"], ["ID", "\tid", None], BOUNDS, [None]
        )
        + generate_rows(
            40, retail_targets, ["o_custkey", "O_ORDERKEY", "O_GONE"], BOUNDS, [None]
        )
    )
    rng.shuffle(rows)
    return [(str(n) if n % 3 == 0 else f"TC_{n}", *row) for n, row in enumerate(rows)]


def _build_edited_testcases() -> list[tuple]:
    """Build manually edited testcases with the IDs two rules get when all projects are registered."""
    rows = []
    for version in range(19, 18 + len(PROJECTS)):
        for rule_index, description in (
            (1, f"RULE_SQL: {RETAIL_RULES[1][2]}\n"),
            (2, "RULE_SQL: 1"),
        ):
            table, column, _ = RETAIL_RULES[rule_index]
            key_prefix = (
                f"VALIDATION_METIER|RETAIL.{table}|{column}|MET_VAL_RULE_{rule_index}"
            )
            digest = hashlib.sha256(
                f"{key_prefix}|1|{version}|RULE_{rule_index}".encode()
            ).hexdigest()
            rows.append(
                (f"TC_{digest[:32]}", None, 1, None, None, "M6", None, description, 1.0)
            )
    return rows


def _generate_history(rng: random.Random, testcase_ids: list[str]) -> list[tuple]:
    rows = []
    for tst_idf in [*testcase_ids[:90], "deleted", "tc_1"]:
        outcomes = rng.choice(
            [["OK"], ["OK", "KO", "KO", "KO", "ERROR"], ["OK", "KO", "ok"]]
        )
        for run_time in rng.sample(RUN_TIMES, rng.choice([1, 2, 14, len(RUN_TIMES)])):
            rows.append(
                (
                    tst_idf,
                    run_time,
                    rng.choice([None, 0.0, 0.0, 0.5]),
                    rng.choice(outcomes),
                )
            )
    return rows


def _generate_reports(rng: random.Random, testcase_ids: list[str]) -> list[tuple]:
    times = [
        *(None, 0, "", "soon", "1748736000", True, "2025-02-30T00:00:00", "2025"),
        *(
            1748736000,
            1748736020000,
            1748736000.25,
            "2025-06-01",
            "2025-03-09T02:30:00",
        ),
        *(
            "2025-06-01T00:00:00Z",
            "2025-06-01T05:30:20+05:30",
            "2025-05-31 19:00:00.5-05:00",
        ),
    ]
    labels = [None, "", "003", "A-6-0", "TST_ID=9 x 12", "x12\n", "٣", "9" * 20]
    labels.append("TST_ID=x TST_ID=15")

    def sample_fields(**fields) -> dict:
        return {
            name: rng.choice(pool)
            for name, pool in fields.items()
            if rng.random() < 0.75
        }

    def make_check() -> dict:
        id_pool = [None, "", 3, 0, *testcase_ids[:6]]
        attributes = ["stray", None, 4, sample_fields(name=["tst_idf"], value=id_pool)]
        attributes += [sample_fields(name=["TST_IDF"], value=id_pool) for _ in range(2)]
        metrics = [
            None,
            {},
            {"z": "5", "t": True, "m": 7.5, "a": 1},
            {"n": {"deep": 1}},
            [2],
        ]
        values = [None, 0, 0.5, "1"]
        return sample_fields(
            name=labels,
            identity=labels,
            outcome=[
                None,
                "pass",
                "pass",
                "Ok",
                "FAIL",
                "warn",
                "pass ",
                "skipped",
                "x",
            ],
            definition=[None, "TST_IDF: TC_1", 'TST_IDF: "" TST_IDF:\n "TC_2"'],
            resourceAttributes=[
                None,
                "text",
                *(rng.sample(attributes, size) for size in (3, 2)),
            ],
            attributes=[None, [], sample_fields(TST_IDF=id_pool)],
            diagnostics=[
                None,
                5,
                *(sample_fields(value=values, metrics=metrics) for _ in range(4)),
            ],
        )

    bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        '[{"checks": []}]',
        "{}",
        "{} x",
        "{}{}",
    ]
    bodies += ["{'a': 1}", '{"checks": "none"}', '{"checks": {"a": 1}}']
    bodies += ['{"checks": [{"outcome": "pass"}, {"na']
    for _ in range(30):
        report = sample_fields(
            scanEndTimestamp=times, scanStartTimestamp=times, dataTimestamp=times
        )
        report["checks"] = _random_list(rng, make_check, 16)
        bodies.append(
            json.dumps(report, indent=rng.choice([None, 1]), ensure_ascii=False)
        )
    bodies.append(bodies[-1])
    return [
        (report_id, rng.choice(RUN_TIMES[-3:]), body)
        for report_id, body in enumerate(bodies, -1)
    ]
