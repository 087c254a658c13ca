from datetime import date, datetime, timedelta, timezone

import pytest

from tablewarden.functions import names, text, times
from tablewarden.functions.outcomes import evaluate_bounds
from tablewarden.functions.rules import Rule
from tests.support import evaluate_column_function


def assert_function_results(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def test_normalize_trims_unicode_whitespace_and_uppercases(spark):
    cases = {
        "\t a b\xa0\u3000\n": "A B",
        None: "",
        "\u200bé": "\u200bÉ",
        "straße": "STRASSE",
    }
    assert_function_results(spark, text.normalize, cases)


def test_normalizes_dataset_and_schema_names(spark):
    cases = {
        " a . b ": "A.B",
        "a. b . c": "A.B . C",
        "a": "A",
        ".": ".",
        " ": None,
        None: None,
    }
    assert_function_results(spark, names.tidy_dataset, cases)
    cases = {
        " sch_ref_shop": "SHOP",
        "X_SCH_REF_Y": "X_SCH_REF_Y",
        "SCH_REF_": None,
        None: None,
    }
    assert_function_results(spark, names.logical_schema, cases)


def test_identifiers_are_ascii(spark):
    cases = {" a_1\n": True, "": False, "é": False, "a b": False, "a;--": False}
    assert_function_results(spark, names.is_identifier, cases)


def test_parses_iso_8601_timestamps(spark):
    noon = datetime(2025, 3, 9, 12)
    cases = {
        "2025-03-09T12:00:00Z": noon,
        "2025-03-09 07:00-05:00": noon,
        "20250309T173000+0530": noon,
        "2025-03-09T13+01": noon,
        "2025-03-09T12:00:00,1234567": noon.replace(microsecond=123456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
    }
    invalid = [
        "2025",
        "12:30",
        "now",
        "2025-02-30",
        "2025-03-09T25:00",
        "2025-03-09\n",
        "",
        None,
    ]
    assert_function_results(spark, times.from_iso_8601, cases | dict.fromkeys(invalid))


def test_parses_epoch_seconds_and_milliseconds(spark):
    cases = {
        "1748736000.25": datetime(2025, 6, 1, 0, 0, 0, 250000),
        "1748736000001": datetime(2025, 6, 1, 0, 0, 0, 1000),
        "-1": datetime(1969, 12, 31, 23, 59, 59),
        "1000000000000": None,
        "9000000000000000000": None,
    }
    assert_function_results(
        spark, lambda value: times.from_epoch(value.cast("decimal(28,9)")), cases
    )


def test_timestamp_literals_are_utc(spark):
    paris_time = datetime(2025, 7, 1, 8, tzinfo=timezone(timedelta(hours=2)))
    row = (
        spark.range(1)
        .select(
            times.timestamp_literal(paris_time),
            times.timestamp_literal(date(2025, 7, 1)),
        )
        .first()
    )
    assert tuple(row) == (datetime(2025, 7, 1, 6), datetime(2025, 7, 1))


def test_bounds_are_inclusive(spark):
    cases = {1.0: "OK", 2.0: "OK", 2.0000001: "KO", 0.0: "KO", None: "NOT_EVALUATED"}
    assert_function_results(
        spark, lambda value: evaluate_bounds(value, 1.0, 2.0), cases, "double"
    )
    assert evaluate_column_function(
        spark, lambda value: evaluate_bounds(value, 2.0, 1.0), [1.5], "double"
    ) == ["KO"]


@pytest.mark.parametrize(
    ("sql", "cases"),
    [
        ("REGEXP_LIKE({column}, '^[0-9]+$')", {"12": True, "12\n": False, None: None}),
        (
            "regexp_like (TRIM({column}), 'a|bc')",
            {" a ": True, "bc": True, "abc": False},
        ),
        ("REGEXP_LIKE({column}, 'a.b', 'is')", {"A\nB": True}),
        ("REGEXP_LIKE({column}, 'a', 'ic')", {"A": False, "a": True}),
        ("{column} NOT RLIKE 'a|b'", {"a": False, "ab": True}),
        ("RLIKE({column}, '[0-9]+')", {"12": True, "x12": False}),
        ("NOT regexp ({column}, '[0-9]+')", {"12": False, "x12": True}),
        ("{column} RLIKE ('[0-9]' || '+')", {"12": True, "x12": False}),
        (r"{column} RLIKE r'\d+' -- it's digits", {"12": True, "x12": False}),
        ("false OR 'x' || {column} RLIKE 'x.' AND true", {"1": True, "12": False}),
        ("CASE WHEN true THEN {column} END RLIKE 'a'", {"a": True, "ab": False}),
        ("'ab' RLIKE {column}", {"a": False, "a.": True, None: None}),
        (
            r"{column} RLIKE '(\\w|\\s|[.,-])*'",
            {"a b," * 20_000: True, "a" * 80_000 + "!": False},
        ),
        (
            "{column} RLIKE '(ab|c)+'",
            {"abc" * 30_000: True, "abc" * 30_000 + "\n": False},
        ),
        (
            """{column} = "Value" AND {column} LIKE '"%"'""",
            {'"a"': True, "Value": False},
        ),
        ("{column} = 'REGEXP_LIKE('", {"REGEXP_LIKE(": True}),
        ("{column} NOT IN ('L''AUTRE')", {"L'AUTRE": False, "LAUTRE": True}),
    ],
)
def test_rule_patterns_match_whole_values(spark, sql, cases):
    assert_function_results(
        spark, lambda _: Rule("rule", "value", sql).violation(spark), cases
    )
