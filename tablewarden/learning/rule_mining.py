"""Suggest business rules by profiling mostly valid data.

Candidate rules are derived from value counts and quantile sketches. A final pass evaluates the
candidates exactly as a scan would and keeps those that meet the minimum support.
"""

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tablewarden.functions.outcomes import safe_divide
from tablewarden.functions.patterns import sql_text
from tablewarden.functions.rules import Rule
from tablewarden.functions.text import quoted, strip
from tablewarden.operators.checks import is_complete
from tablewarden.operators.relational import explode_records
from tablewarden.sources.scratch import materialize
from tablewarden.sources.stored import empty_table

_TAIL_QUANTILES = (0.02, 0.98)
_PERCENTILE_ACCURACY = 1000

# A string's shape replaces each run of one character class with a single marker.
_CHARACTER_CLASSES = {"9": "[0-9]", "A": r"\p{Lu}", "a": r"\p{Ll}"}

SUGGESTION_SCHEMA = """
    column_name string, rule_kind string, validation_id string, rule_sql string,
    checked_rows bigint, invalid_count bigint, support double
"""


class _CandidateRule(NamedTuple):
    kind: str
    columns: tuple[str, ...]
    sql: str


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds a rule must meet to be suggested."""

    min_support: float = 0.95
    """Minimum fraction of applicable rows that must satisfy the rule."""
    min_values: int = 50
    """Minimum number of non-null values in the rule's column."""
    rare_share: float = 0.01
    """Relative frequency at or above which a value or shape is always considered valid."""
    min_gap: float = 1.5
    """Minimum frequency ratio of the rarest valid value or shape to the most common invalid one."""

    def least_valid_count(
        self, items_by_count: Mapping[int, int], total: int
    ) -> int | None:
        """Return the minimum frequency of a valid item, or None if the items form no closed set.

        The cutoff is the first frequency gap with only rare items below it. The set is closed if it
        covers `min_support` of the values, regardless of its cardinality. If most values are rare,
        a drop within sampling noise, such as from two occurrences to one, doesn't count as a gap.
        """
        counts = sorted(items_by_count, reverse=True)
        rare_total = sum(
            n * items_by_count[n] for n in counts if n < self.rare_share * total
        )
        covered = 0
        for count, next_count in zip(counts, [*counts[1:], 1]):
            covered += count * items_by_count[count]
            is_rare = next_count == 1 or next_count < self.rare_share * total
            noise = math.sqrt(count + next_count) if 2 * rare_total > total else 0
            is_gap = (
                is_rare
                and count >= self.min_gap * next_count
                and count - next_count > noise
            )
            if is_gap and covered >= self.min_support * total:
                return count
        return None


def suggest_rules(
    df: DataFrame,
    id_columns: Collection[str] = (),
    thresholds: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Suggest rules that nearly all rows satisfy.

    `id_columns` keep gaining new values, so they get no allowed-value list or upper bound.
    `validation_id`, `column_name` and `rule_sql` can be copied directly into a manifest;
    `invalid_count` is what the rule's first scan would report.
    """
    spark = df.sparkSession
    candidates = list(_generate_candidates(df, id_columns, thresholds))
    if not candidates:
        return empty_table(spark, StructType.fromDDL(SUGGESTION_SCHEMA))

    def build_suggestion(candidate: _CandidateRule) -> dict[str, object]:
        rule_id = "_".join([candidate.kind, *candidate.columns])
        rule = Rule(rule_id, candidate.columns[0], candidate.sql)
        checked_rows = F.count_if(is_complete(candidate.columns))
        invalid_count = F.count_if(rule.violation(spark))
        return {
            "column_name": rule.column,
            "rule_kind": candidate.kind,
            "validation_id": rule.rule_id,
            "rule_sql": rule.sql,
            "checked_rows": checked_rows,
            "invalid_count": invalid_count,
            "support": safe_divide(checked_rows - invalid_count, checked_rows),
        }

    suggestions_df = df.agg(explode_records(map(build_suggestion, candidates)))
    return suggestions_df.filter(F.col("support") >= thresholds.min_support)


def _generate_candidates(
    df: DataFrame, id_columns: Collection[str], thresholds: SuggestionThresholds
) -> Iterator[_CandidateRule]:
    """Yield applicable allowed-value and pattern or range rules per column, then date orderings."""

    def columns_of_type(data_type: type) -> list[str]:
        return [
            field.name for field in df.schema if isinstance(field.dataType, data_type)
        ]

    col = {name: F.col(quoted(name)) for name in df.columns}
    string_columns = columns_of_type(StringType)
    numeric_columns = columns_of_type(NumericType)
    date_columns = columns_of_type(DateType)
    categorical_columns = [
        name
        for name in string_columns + columns_of_type(IntegralType)
        if name not in id_columns
    ]
    date_pairs = list(itertools.permutations(date_columns, 2))
    stats = _compute_aggregates(
        df,
        {
            **{("count", name): F.count(col[name]) for name in df.columns},
            **{
                ("tails", name): _tail_quantiles(col[name].cast("double"))
                for name in numeric_columns
            },
            **{
                ("tails", name): _tail_quantiles(F.unix_date(col[name]))
                for name in date_columns
            },
            **{("both", pair): F.count_if(is_complete(pair)) for pair in date_pairs},
            **{
                ("ordered", (a, b)): F.count_if(col[a] <= col[b]) for a, b in date_pairs
            },
        },
    )
    non_null_counts = {
        name: count
        for name in col
        if (count := stats["count", name]) >= thresholds.min_values
    }
    categorical_counts = {
        name: count
        for name, count in non_null_counts.items()
        if name in categorical_columns
    }
    allowed_values, shapes = _infer_allowed_values(
        df, categorical_counts, string_columns, thresholds
    )

    for name in non_null_counts:
        if name in allowed_values:
            values = (
                allowed_values[name]
                if name in string_columns
                else map(int, allowed_values[name])
            )
            values_sql = ", ".join(map(_to_sql_literal, sorted(values)))
            yield _CandidateRule(
                "allowed_values", (name,), f"{{column}} NOT IN ({values_sql})"
            )
        if name in shapes:
            pattern = _to_sql_literal(
                "|".join(map(_shape_to_regex, sorted(shapes[name])))
            )
            yield _CandidateRule(
                "pattern", (name,), f"NOT REGEXP_LIKE({{column}}, {pattern})"
            )
        elif name in id_columns:
            if name in numeric_columns and stats["tails", name][0] >= 0:
                yield _CandidateRule("range", (name,), "{column} < 0")
        elif ("tails", name) in stats and all(map(math.isfinite, stats["tails", name])):
            build_outlier_sql = (
                _date_outlier_sql if name in date_columns else _numeric_outlier_sql
            )
            yield _CandidateRule(
                "range", (name,), build_outlier_sql(*stats["tails", name])
            )

    for pair in date_pairs:
        min_ordered_rows = (
            max(thresholds.min_values, stats["both", pair]) * thresholds.min_support
        )
        if stats["ordered", pair] >= min_ordered_rows:
            yield _CandidateRule("ordering", pair, f"{{column}} > {quoted(pair[1])}")


def _infer_allowed_values(
    df: DataFrame,
    non_null_counts: Mapping[str, int],
    string_columns: Collection[str],
    thresholds: SuggestionThresholds,
) -> tuple[Mapping[str, Collection[str]], Mapping[str, Collection[str]]]:
    """Infer the allowed values and string shapes for the columns in `non_null_counts`."""
    if not non_null_counts:
        return {}, {}
    unpivoted = explode_records(
        {"name": name, "item": F.col(quoted(name)).cast("string")}
        for name in non_null_counts
    )
    non_blank_df = df.select(unpivoted).filter(strip("item") != "")
    value_counts_df = materialize(
        non_blank_df.groupBy("name", "item").agg(F.count("*").alias("rows"))
    )
    frequent_values = _collect_valid_items(value_counts_df, non_null_counts, thresholds)
    allowed_values = {
        name: _drop_spelling_variants(counts)
        for name, counts in frequent_values.items()
        if not _is_prose(counts, thresholds.rare_share)
    }
    strings_df = value_counts_df.filter(F.col("name").isin(list(string_columns)))
    for name, items in allowed_values.items():
        if spelling_variants := frequent_values[name].keys() - items:
            strings_df = strings_df.filter(
                (F.col("name") != name) | ~F.col("item").isin(spelling_variants)
            )
    shapes = strings_df.groupBy("name", _text_shape(F.col("item")).alias("item"))
    shapes = materialize(shapes.agg(F.sum("rows").alias("rows")))
    return allowed_values, _collect_valid_items(shapes, non_null_counts, thresholds)


def _collect_valid_items(
    counts_df: DataFrame,
    non_null_counts: Mapping[str, int],
    thresholds: SuggestionThresholds,
) -> dict[str, dict[str, int]]:
    """Return the row count of each valid item, for each column whose items form a closed set.

    Only the frequency histogram and the items of closed sets are collected to the driver.
    """
    items_by_count = defaultdict(dict)
    for name, row_count, item_count in (
        counts_df.groupBy("name", "rows").count().collect()
    ):
        items_by_count[name][row_count] = item_count
    is_valid = F.lit(False)
    for name, histogram in items_by_count.items():
        if min_count := thresholds.least_valid_count(histogram, non_null_counts[name]):
            is_valid |= (F.col("name") == name) & (F.col("rows") >= min_count)
    valid_items = defaultdict(dict)
    for name, item, row_count in counts_df.filter(is_valid).collect():
        valid_items[name][item] = row_count
    return {
        name: items for name, items in valid_items.items() if not _is_free_text(items)
    }


def _drop_spelling_variants(counts: Mapping[str, int]) -> list[str]:
    """Drop values that differ only in case or padding from one at least ten times as frequent."""
    max_counts = {
        value.strip().upper(): counts[value] for value in sorted(counts, key=counts.get)
    }
    return [
        value
        for value in counts
        if 10 * counts[value] > max_counts[value.strip().upper()]
    ]


def _is_prose(counts: Mapping[str, int], rare_share: float) -> bool:
    """Return whether most rows hold a rare phrase with lowercase words, as in a comment field."""
    total = sum(counts.values())
    rare_values = (value for value in counts if counts[value] < rare_share * total)
    phrases = (
        value for value in rare_values if any(map(str.islower, value.split()[1:]))
    )
    return 2 * sum(map(counts.get, phrases)) > total


def _is_free_text(items: Collection[str]) -> bool:
    """Return whether most items differ only in how many times a word or word shape repeats."""
    collapsed = {re.sub(r"(?<!\S)(\S+)(?: \1)+(?!\S)", r"\1", item) for item in items}
    return 2 * len(collapsed) < len(items)


def _compute_aggregates(df: DataFrame, aggregates: Mapping[Hashable, Column]) -> dict:
    """Compute global aggregates in a single pass."""
    if not aggregates:
        return {}
    [row] = df.agg(*aggregates.values()).collect()
    return dict(zip(aggregates, row))


def _tail_quantiles(value: Column) -> Column:
    return F.percentile_approx(value, _TAIL_QUANTILES, _PERCENTILE_ACCURACY)


def _text_shape(text: Column) -> Column:
    """Replace digit, uppercase and lowercase runs with markers, e.g. DESK-0042 becomes A-9."""
    for marker, char_class in _CHARACTER_CLASSES.items():
        text = F.regexp_replace(text, f"{char_class}+", marker)
    return text


def _shape_to_regex(shape: str) -> str:
    def char_to_regex(character: str) -> str:
        if character in _CHARACTER_CLASSES:
            return f"{_CHARACTER_CLASSES[character]}+"
        return re.sub(r"[][\\.^$|?*+(){}]", r"\\\g<0>", character)

    return "".join(map(char_to_regex, shape))


def _numeric_outlier_sql(low: float, high: float) -> str:
    """Build a SQL predicate for values far outside [low, high] or with an unexpected sign."""
    margin = 3 * (high - low) or abs(high) or 1
    unit = 10.0 ** math.floor(math.log10(margin))
    lower = math.floor((low - margin) / unit) * unit
    upper = math.ceil((high + margin) / unit) * unit
    if low >= 0 >= lower:
        lower_predicate = "{column} <= 0" if low > 0 else "{column} < 0"
    else:
        lower_predicate = f"{{column}} < {lower:.15g}"
    return f"{lower_predicate} OR {{column}} > {upper:.15g}"


def _date_outlier_sql(low: int, high: int) -> str:
    """Build a SQL predicate for dates years outside [low, high], such as placeholder dates.

    The upper margin is wider to allow for new data.
    """
    epoch = date(1970, 1, 1)
    min_year = max((epoch + timedelta(low)).year - 2, date.min.year)
    max_year = min((epoch + timedelta(high)).year + 10, date.max.year)
    return f"{{column}} NOT BETWEEN DATE '{min_year:04d}-01-01' AND DATE '{max_year:04d}-12-31'"


def _to_sql_literal(value: str | int) -> str:
    return sql_text(value) if isinstance(value, str) else str(value)
