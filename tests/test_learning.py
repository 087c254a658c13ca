"""Evaluate the learned models on holdout data and on synthetic data with known causes."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewarden.functions.rules import Rule
from tablewarden.learning import related_failures
from tablewarden.learning.amounts import fit_amount_model
from tablewarden.learning.failure_risk import predict_failure_risk
from tablewarden.learning.rule_mining import suggest_rules
from tablewarden.learning.thresholds import learn_bounds
from tablewarden.operators.checks import count_rule_violations
from tablewarden.queries import learned, retail
from tests.support import connect_duckdb, make_df, normalize_rows

JUNE_START = date(2025, 6, 1)


def day(offset: int) -> datetime:
    return datetime(2025, 4, 1) + timedelta(offset)


def test_bounds_separate_passes_from_failures_on_holdout_data(spark, small_dir):
    db = connect_duckdb(small_dir)
    db.register("bounds", learned.learn_thresholds(spark, small_dir).toArrow())
    training_sql = """
        SELECT bool_and(coalesce(size = train_count AND middle BETWEEN low AND high, false))
        FROM bounds FULL JOIN (
            SELECT res_id_testcase, count(res_valeur_mesuree) AS size,
                   median(res_valeur_mesuree) AS middle
            FROM result_history WHERE res_resultat = 'OK' AND res_date_execution < '2025-06-01'
            GROUP BY 1 HAVING size >= 20) USING (res_id_testcase)"""
    holdout_sql = """
        SELECT res_resultat, avg((res_valeur_mesuree BETWEEN low AND high)::INT)
        FROM result_history JOIN bounds USING (res_id_testcase)
        WHERE res_date_execution >= '2025-06-01' GROUP BY 1"""
    assert db.sql(training_sql).fetchall() == [(True,)]
    in_bounds_rates = dict(db.sql(holdout_sql).fetchall())
    assert in_bounds_rates["OK"] >= 0.9 and in_bounds_rates["KO"] <= 0.3


def test_bounds_ignore_outliers_non_finite_values_and_holdout_rows(spark):
    values = [*range(10, 40), 5000, float("nan"), float("inf"), None]
    rows = [("steady", day(n), value, "OK") for n, value in enumerate(values)]
    rows += [("steady", day(70), -99, "OK"), ("steady", day(50), -99, "KO")]
    rows += [("rare", day(0), 1, "OK")]
    rows += [("vast", day(n), (-1) ** n * 1.7e308, "OK") for n in range(20)]
    steady, extreme = normalize_rows(
        learn_bounds(make_df(spark, "result_history", rows), JUNE_START, 20)
    )
    assert steady[:3] == ("steady", 31, 10.0) and 39 <= steady[3] < 100
    assert extreme == ("vast", 20, -1.7e308, 1.7e308)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_failure_risk_scores_all_holdout_results_and_ranks_failures_first(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    risks_df = learned.predict_check_failures(spark, folder)
    expected_sql = """
        SELECT res_id_testcase, res_date_execution, res_resultat = 'KO',
               row_number() OVER (PARTITION BY res_id_testcase ORDER BY res_date_execution) - 1
        FROM result_history WHERE res_resultat IN ('OK', 'KO')
        QUALIFY res_date_execution >= '2025-06-01'"""
    holdout_results = connect_duckdb(folder).sql(expected_sql).fetchall()
    assert normalize_rows(risks_df.drop("failure_probability")) == normalize_rows(
        holdout_results
    )
    scored = risks_df.toArrow().to_pandas()
    assert scored.failure_probability.between(0, 1).all()
    if data == "small_dir":
        assert compute_roc_auc(scored.failed, scored.failure_probability) >= 0.85


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_failure_risk_does_not_leak_current_or_future_outcomes(
    spark, awkward_dir, as_if_huge
):
    inputs = retail.tables(spark, awkward_dir)
    history_df = inputs["result_history"]
    cutoff = "TIMESTAMP_NTZ '2025-06-01 00:00:20'"
    flipped_df = history_df.withColumn(
        "res_resultat",
        F.expr(
            f"if(res_date_execution >= {cutoff}, reverse(res_resultat), res_resultat)"
        ),
    )
    cutoff_filter = f"res_date_execution <= {cutoff}"
    original_risks, flipped_risks = (
        normalize_rows(
            predict_failure_risk(df, inputs["testcases"], JUNE_START)
            .where(cutoff_filter)
            .drop("failed")
        )
        for df in (history_df, flipped_df)
    )
    assert original_risks and original_risks == flipped_risks


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_expected_prices_fit_holdout_line_items(spark, request, data):
    folder = request.getfixturevalue(data)
    valid_lines_sql = """
        SELECT l_orderkey, l_linenumber, loaded_at, l_extendedprice FROM raw_lineitem
        SEMI JOIN raw_partsupp
          ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey AND ps_supplycost > 0
        WHERE l_quantity > 0 AND l_extendedprice > 0 AND loaded_at >= '2025-05-01'"""
    scored = learned.score_price_anomalies(spark, folder).collect()
    assert normalize_rows(row[:4] for row in scored) == normalize_rows(
        connect_duckdb(folder).sql(valid_lines_sql).fetchall()
    )
    ratios = [row.expected_price / float(row.l_extendedprice) for row in scored]
    assert min(ratios) > 0
    assert [row.is_anomaly for row in scored] == [
        not 1 / 3 <= ratio <= 3 for ratio in ratios
    ]
    if data == "small_dir":
        assert statistics.median(abs(ratio - 1) for ratio in ratios) <= 0.03


def test_amount_model_is_robust_to_unit_errors(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(3000):
        quantity = rng.randint(1, 50)
        cost = rng.uniform(1, 200)
        lines.append(
            (2 * cost * quantity**0.9 * rng.choice([1, 1, 1, 1, 100]), quantity, cost)
        )
    model = fit_amount_model(
        make_df(spark, "a double, q double, c double", lines), "a", "q", "c"
    )
    predicted = (
        spark.range(1).select(model.expected(F.lit(20.0), F.lit(50.0))).first()[0]
    )
    assert predicted == pytest.approx(2 * 50 * 20**0.9, rel=0.02)


def test_suggested_rules_detect_injected_errors_in_new_rows(spark):
    schema = """
        state string, code string, price double, sent date, received date, remark string, void int
    """

    def generate_valid_rows(count: int, seed: int) -> list[tuple]:
        rng = random.Random(seed)
        return [
            (
                rng.choice(["open", "l'autre", "back\\slash", None]),
                f"{rng.choice(['AB', 'É'])}.({rng.randrange(10**6)})",
                rng.uniform(5, 90),
                *sorted(day(rng.randrange(60)).date() for _ in range(2)),
                " ".join(["word"] * rng.randint(1, 40)),
            )
            for _ in range(count)
        ]

    invalid_rows = [("OPEN", "ABx(12)", -3.0, date(9999, 12, 31), date(1900, 1, 1), "")]
    suggestions = suggest_rules(
        make_df(spark, schema, generate_valid_rows(1000, 1) + invalid_rows * 10)
    ).collect()
    assert {row.validation_id: row.invalid_count for row in suggestions} == {
        "allowed_values_state": 10,
        "pattern_state": 10,
        "pattern_code": 10,
        "range_price": 10,
        "range_sent": 10,
        "range_received": 10,
        "ordering_sent_received": 10,
    }
    rules = [
        Rule(row.validation_id, row.column_name, row.rule_sql) for row in suggestions
    ]
    violations_df = count_rule_violations(
        make_df(spark, schema, generate_valid_rows(1000, 2) + invalid_rows * 3), rules
    )
    assert {row.invalid_count for row in violations_df.collect()} == {3}


def test_suggestions_recover_standard_rules(spark, small_dir):
    suggestions_df = learned.suggest_business_rules(spark, small_dir)
    rules = dict(suggestions_df.select("validation_id", "rule_sql").collect())
    assert rules["allowed_values_o_orderstatus"] == "{column} NOT IN ('F', 'O', 'P')"
    assert rules["ordering_l_shipdate_l_receiptdate"] == "{column} > `l_receiptdate`"
    assert rules["range_l_quantity"].startswith("{column} <= 0 OR")
    assert rules["range_l_discount"].startswith("{column} < 0 OR")
    assert not any("comment" in name for name in rules)
    assert {
        "allowed_values_o_clerk",
        "pattern_o_clerk",
        "pattern_c_phone",
    } <= rules.keys()
    assert (
        rules["allowed_values_c_nationkey"] == f"{{column}} NOT IN {tuple(range(23))}"
    )


def test_allowed_values_and_patterns_support_long_lists_and_rare_values(spark):
    formats = ["AB-{}", "{}/x", "({})", "No. {}", "{}"]
    states = ["open"] * 5900 + ["shut"] * 3990 + ["held"] * 100 + ["opne"] * 10
    rows = [(n % 25, formats[n % 5].format(n), state) for n, state in enumerate(states)]
    suggestions_df = suggest_rules(
        make_df(spark, "code int, label string, state string", rows)
    )
    rules = {
        row.validation_id: (row.rule_sql, row.invalid_count)
        for row in suggestions_df.collect()
    }
    assert rules["allowed_values_code"] == (f"{{column}} NOT IN {tuple(range(25))}", 0)
    assert rules["allowed_values_state"] == (
        "{column} NOT IN ('held', 'open', 'shut')",
        10,
    )
    assert (rules["pattern_label"][0].count("|"), rules["pattern_label"][1]) == (4, 0)


@pytest.mark.parametrize("rows", [3000, 30_000])
def test_rule_kinds_are_independent_of_table_size(spark, rows):
    df = spark.range(rows).selectExpr(
        "concat('DESK-', id % 300) AS desk", "id % 200 AS stock"
    )
    rules = {row.validation_id: row for row in suggest_rules(df).collect()}
    assert set(rules) == {
        "allowed_values_desk",
        "pattern_desk",
        "allowed_values_stock",
        "range_stock",
    }
    assert rules["allowed_values_desk"].rule_sql.count("DESK-") == 300
    assert {
        row.invalid_count for row in rules.values() if row.rule_kind != "range"
    } == {0}
    assert rules["range_stock"].rule_sql.startswith("{column} <= 0 OR")


def test_no_allowed_values_rule_for_free_text_or_low_frequency_numbers(spark):
    rng = random.Random(4)
    rows = [(f"parcel {n % 300} came late", rng.randrange(750)) for n in range(3000)]
    suggestions = suggest_rules(
        make_df(spark, "remark string, stock int", rows)
    ).collect()
    assert {row.validation_id for row in suggestions} == {
        "pattern_remark",
        "range_stock",
    }


def get_check_groups(
    spark, failing_days: dict[tuple[str, str], set[int]]
) -> list[tuple]:
    history = [
        (name, day(n), None, "KO" if n in days else "ERROR" if n == 40 else "OK")
        for (name, _), days in failing_days.items()
        for n in range(90)
    ]
    testcases = [
        {"tst_idf": name, "tst_table_cible": table} for name, table in failing_days
    ]
    groups_df = related_failures.failure_groups(
        make_df(spark, "result_history", history),
        make_df(spark, "testcases", testcases),
    )
    return normalize_rows(
        groups_df.select("group_id", "group_size", "group_datasets").distinct()
    )


def test_groups_ongoing_and_cross_schema_outages(spark):
    failing_days = {
        **{(f"live{n:02d}", "S.T"): set(range(80, 90)) for n in range(30)},
        **{(f"wide{n}", f"S{n}.T"): {5, 15, 25, 35} for n in range(5)},
        ("other_table", "S.U"): set(range(80, 90)),
    }
    expected = [("live00", 30, 1), ("other_table", 1, 1), ("wide0", 5, 5)]
    assert get_check_groups(spark, failing_days) == expected


def test_groups_checks_with_common_root_cause(spark, as_if_huge):
    outage_days = {10, 11, 30, 31, 32, 50}
    failing_days = {
        **{
            (f"outage{n:03d}", f"S.T{n % 7}"): outage_days | {60 + 2 * (n % 9)}
            for n in range(120)
        },
        ("other_schema", "Z.T"): outage_days,
        ("table_a", "S.U"): {20},
        ("table_b", "s. u"): {20},
        ("coincidence", "S.V"): {20},
        ("chronic_a", "S.W"): set(range(3, 90)),
        ("chronic_b", "S.W"): set(range(5, 90)),
        ("steady", "S.T0"): set(),
    }
    assert get_check_groups(spark, failing_days) == [
        ("chronic_a", 1, 1),
        ("chronic_b", 1, 1),
        ("coincidence", 1, 1),
        ("other_schema", 1, 1),
        ("outage000", 120, 7),
        ("table_a", 2, 1),
    ]


def generate_checks_with_similar_pairs() -> dict[str, tuple[str | None, set[int]]]:
    """Map synthetic check IDs to (table, state changes), in pairs with equal or similar changes."""
    rng, checks = random.Random(5), {}
    tables = ["S.HOT"] * 30 + [f"S.T{n}" for n in range(30)] + ["Y.T", "Z.T", None] * 3
    for n in range(600):
        changes = rng.sample(range(182), rng.choice([2, 4, 5, 6, 8, 9, 10, 15, 20, 35]))
        overlap = round(len(changes) * rng.choice([0.35, 0.4, 0.8, 1]))
        checks[f"{n:03d}a"] = (rng.choice(tables), set(changes))
        checks[f"{n:03d}b"] = (rng.choice(tables), set(changes[:overlap]))
    return checks


@pytest.mark.parametrize("options", [{}, {"tile": 4}])
def test_groups_all_related_pairs_in_schema_with_many_checks(
    spark, monkeypatch, options
):
    checks = generate_checks_with_similar_pairs()
    expected = {name: name for name in checks}
    for a, b in itertools.combinations(checks, 2):
        (table_a, changes_a), (table_b, changes_b) = checks[a], checks[b]
        min_overlap, min_jaccard = 6, 0.8
        if table_a and table_b and table_a[0] == table_b[0]:
            min_overlap = 2 if table_a == table_b else 4
            min_jaccard = 0.4
        overlap = len(changes_a & changes_b)
        if (
            overlap >= min_overlap
            and overlap / len(changes_a | changes_b) >= min_jaccard
        ):
            target, source = sorted([expected[a], expected[b]])
            expected = {
                name: target if group == source else group
                for name, group in expected.items()
            }

    schema = "tst_idf string, dataset string, changes array<int>, failing_since date"
    rows = [
        (name, table, sorted(changes), None)
        for name, (table, changes) in checks.items()
    ]
    monkeypatch.setattr(
        related_failures, "state_changes", lambda *_: make_df(spark, schema, rows)
    )
    groups_df = related_failures.failure_groups(None, None, **options)
    actual = dict(groups_df.select("tst_idf", "group_id").collect())
    assert len(set(actual.values())) == len(set(expected.values()))
    assert actual == expected


def test_history_without_state_changes_has_no_groups(spark):
    assert get_check_groups(spark, {("steady", "S.T"): set()}) == []


def test_groups_match_brute_force_pairwise_comparison(spark, small_dir):
    inputs = retail.tables(spark, small_dir)
    checks = related_failures.state_changes(
        inputs["result_history"], inputs["testcases"]
    ).collect()
    groups_df = learned.group_related_failures(spark, small_dir)
    group_ids = dict(groups_df.select("tst_idf", "group_id").collect())
    neighbors = defaultdict(set)
    for a, b in itertools.permutations(checks, 2):
        intersection = set(a.changes) & set(b.changes)
        union = set(a.changes + b.changes)
        same_schema = a.dataset.split(".")[0] == b.dataset.split(".")[0]
        min_overlap = max(0.4 * len(union), 2 if a.dataset == b.dataset else 4)
        same_outage = (
            a.dataset == b.dataset and a.failing_since == b.failing_since is not None
        )
        near_equal = len(intersection) >= max(0.8 * len(union), 6)
        if (
            same_schema
            and len(intersection) >= min_overlap
            or same_outage
            or near_equal
        ):
            neighbors[a.tst_idf].add(b.tst_idf)
    same_group = [group_ids[a] == group_ids[b] for a in neighbors for b in neighbors[a]]
    assert len(same_group) > 20 and all(same_group)
    for check_id, group_id in group_ids.items():
        assert check_id == group_id or any(
            group_ids[other] == group_id for other in neighbors[check_id]
        )
