"""Business rules: predicates in the warehouse SQL dialect that are true for invalid rows.

The dialect differs from Spark SQL in two ways: double quotes delimit identifiers rather than
string literals, and a regex must match the entire value rather than a substring.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.patterns import (
    UnsupportedRuleError,
    dynamic_full_match_sql,
    full_match_sql,
)
from tablewarden.functions.text import quoted

COLUMN_PLACEHOLDER = "{column}"

_STRING_LITERAL = r"\b[rR]'[^']*'|'(?:[^'\\]|\\.|'')*'"
_IDENTIFIER = r'\w+|`(?:[^`]|``)*`|"(?:[^"]|"")*"'
_TOKEN = re.compile(
    rf"(?s)--[^\n]*|/\*.*?\*/|{_STRING_LITERAL}|(?:{_IDENTIFIER})(?:\.(?:{_IDENTIFIER}))*|->|\s+|."
)

_PATTERN_OPERATORS = ("RLIKE", "REGEXP")
_PATTERN_FUNCTIONS = (*_PATTERN_OPERATORS, "REGEXP_LIKE")
_BRACKETS = {"(": ")", "CASE": "END"}

# Tokens that can follow an unaliased table name.
_TABLE_TERMINATORS = {
    *") , WHERE ON USING JOIN INNER LEFT RIGHT FULL GROUP ORDER LIMIT UNION".split()
}

# Tokens that terminate the operands of a comparison.
_PREDICATE_SEPARATORS = {
    *"AND OR WHEN THEN ELSE SELECT DISTINCT FROM WHERE ON HAVING JOIN".split(),
    *", -> AS BY GROUP ORDER LIMIT UNION".split(),
}


@dataclass(frozen=True)
class Rule:
    """A named predicate on one column, referenced in `sql` by the `{column}` placeholder."""

    rule_id: str
    column: str
    sql: str

    def violation(self, spark: SparkSession) -> Column:
        return F.expr(compile_rule(spark, self.sql, quoted(self.column)))


def compile_rule(
    spark: SparkSession,
    rule_sql: str,
    column_sql: str,
    resolve_view: Callable[[str], str | None] = lambda dataset: None,
) -> str:
    """Compile a rule to Spark SQL. `resolve_view` maps a subquery's SCHEMA.TABLE to a view, if any."""
    tokens = _TOKEN.findall(rule_sql.replace(COLUMN_PLACEHOLDER, column_sql))
    tokens = _replace_tables_with_views(
        list(map(_to_spark_dialect, tokens)), resolve_view
    )
    return "".join(_rewrite_regex_predicates(spark, iter(tokens)))


def has_subquery(rule_sql: str) -> bool:
    return "SELECT" in _TOKEN.findall(rule_sql.upper())


def _to_spark_dialect(token: str) -> str:
    if token.startswith(("--", "/*")):
        return " "
    if re.fullmatch(_STRING_LITERAL, token, re.DOTALL) or '"' not in token:
        return token
    return re.sub(
        _IDENTIFIER, lambda match: quoted(_unquote_identifier(match[0])), token
    )


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace(name[0] * 2, name[0]) if name[0] in '"`' else name


def _replace_tables_with_views(
    tokens: list[str], resolve_view: Callable[[str], str | None]
) -> list[str]:
    indices = [idx for idx, token in enumerate(tokens) if not token.isspace()]
    tokens, in_table_list = list(tokens), False
    for prev_idx, idx, next_idx in zip(indices, indices[1:], indices[2:]):
        prev_token = tokens[prev_idx].upper()
        in_table_list = (
            prev_token == "FROM"
            or in_table_list
            and prev_token not in ("(", ")", "WHERE", "BY")
        )
        name_parts = [
            _unquote_identifier(name).upper()
            for name in re.findall(_IDENTIFIER, tokens[idx])
        ]
        if len(name_parts) == 2 and (
            prev_token in ("FROM", "JOIN") or prev_token == "," and in_table_list
        ):
            if view := resolve_view(".".join(name_parts)):
                alias = (
                    quoted(name_parts[1])
                    if tokens[next_idx].upper() in _TABLE_TERMINATORS
                    else ""
                )
                tokens[idx] = f"{view} {alias}"
    return tokens


def _rewrite_regex_predicates(
    spark: SparkSession, tokens: Iterator[str], closing_token: str | None = None
) -> list[str]:
    """Consume tokens through `closing_token`; return rewritten predicates and their separators."""
    parts, operands = [], []
    for token in tokens:
        upper_token = token.upper()
        if upper_token == closing_token or upper_token in _PREDICATE_SEPARATORS:
            parts += [_rewrite_predicate(spark, operands), token]
            operands = []
            if upper_token == closing_token:
                return parts
        elif upper_token in _BRACKETS:
            inner = _rewrite_regex_predicates(spark, tokens, _BRACKETS[upper_token])
            func_idx = _last_token_index(operands)
            if (
                "," in inner
                and "".join(operands[func_idx:]).strip().upper() in _PATTERN_FUNCTIONS
            ):
                arguments = "".join(
                    "\0" if part == "," else part for part in inner[:-1]
                )
                operands[func_idx:] = [
                    _build_match_sql(spark, *arguments.split("\0", 2))
                ]
            else:
                operands.append(token + "".join(inner))
        else:
            operands.append(token)
    if closing_token:
        raise UnsupportedRuleError(f"The rule lacks a closing {closing_token}")
    return [*parts, _rewrite_predicate(spark, operands)]


def _rewrite_predicate(spark: SparkSession, operands: list[str]) -> str:
    """Rewrite `subject [NOT] RLIKE pattern` as a full match; leave other expressions unchanged."""
    indices = [idx for idx, operand in enumerate(operands) if not operand.isspace()]
    term_indices = [idx for idx in indices if operands[idx].upper() not in ("NOT", "!")]
    for prev_idx, idx in zip(term_indices, term_indices[1:-1]):
        if operands[idx].upper() in _PATTERN_OPERATORS:
            subject = operands[term_indices[0] : prev_idx + 1]
            pattern = operands[idx + 1 :]
            negations = operands[: term_indices[0]] + operands[prev_idx + 1 : idx]
            return f"{''.join(negations)} {_build_match_sql(spark, ''.join(subject), ''.join(pattern))} "
    return "".join(operands)


def _last_token_index(operands: list[str]) -> int:
    return max(
        (idx for idx, token in enumerate(operands) if not token.isspace()), default=0
    )


def _build_match_sql(
    spark: SparkSession, subject: str, pattern_sql: str, flags_sql: str = "''"
) -> str:
    pattern = _evaluate_string_constant(spark, pattern_sql)
    flags = _evaluate_string_constant(spark, flags_sql)
    if flags is None:
        raise UnsupportedRuleError("The flags of a pattern must be plain text")
    if pattern is None:
        return dynamic_full_match_sql(spark, subject, pattern_sql, flags)
    return full_match_sql(spark, subject, pattern, flags)


def _evaluate_string_constant(spark: SparkSession, sql: str) -> str | None:
    """Evaluate an expression built only from string literals; otherwise return None."""
    if literal_match := re.fullmatch(r"\s*'([^'\\]*)'\s*", sql):
        return literal_match[1]
    if re.fullmatch(rf"(?:{_STRING_LITERAL}|[\s()|])++", sql, re.DOTALL):
        return spark.sql(f"VALUES (string({sql}))").first()[0]
    return None
