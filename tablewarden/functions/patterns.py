"""Stack-safe regex full matching for values of any length.

Java's regex engine recurses once per repetition of a group, so a pattern such as `(ab|c)*`
overflows the stack on a long value and crashes the executor. A repeated alternation of single
characters is therefore rewritten as a character class, which Java matches iteratively. Any other
repeated group falls back to Arrow's RE2, which is stack-safe but does not support backreferences
or lookarounds.
"""

import re
import threading

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LINEAR_MATCH_UDF = "tablewarden_linear_match"
_UDF_REGISTRATION_LOCK = threading.Lock()

_ESCAPE = r"\\(?:[pPx]\{[^}]*\}|.)"
_CHARACTER_CLASS = rf"\[\^?\]?(?:{_ESCAPE}|[^\[\]\\])*+\]"
_SINGLE_CHARACTER = (
    rf"(?:{_CHARACTER_CLASS}|\\[pP]\{{\w+\}}|\\[dDsSwWtnr\W]|[\w ,;:!#%/<=>@~'\"])"
)
_CHARACTER_ALTERNATION = rf"{_SINGLE_CHARACTER}(?:\|{_SINGLE_CHARACTER})*"
_REPEATED_ALTERNATION = re.compile(
    rf"(?s){_ESCAPE}|{_CHARACTER_CLASS}|\((?:\?:)?(?P<choice>{_CHARACTER_ALTERNATION})\)(?=[*+{{])"
)
_REPETITION = re.compile(
    rf"(?P<deep>(?:\)|\\[RX])\s*[*+{{])|{_ESCAPE}|{_CHARACTER_CLASS}", re.DOTALL
)

# Backreferences, literal quoting and free-spacing mode make groups unsafe to rewrite.
_NOT_REWRITABLE = re.compile(r"\\[1-9kQ]|\(\?[a-zA-Z]*x")


class UnsupportedRuleError(ValueError):
    """Raised when a rule is unsafe to evaluate or cannot be evaluated as written."""


def full_match_sql(
    spark: SparkSession, subject_sql: str, pattern: str, flags: str = ""
) -> str:
    """Build a SQL predicate that tests whether the pattern matches the entire subject."""
    rewritten = (
        pattern
        if _NOT_REWRITABLE.search(pattern)
        else _REPEATED_ALTERNATION.sub(_to_character_class, pattern)
    )
    if not any(match["deep"] for match in _REPETITION.finditer(rewritten)):
        return (
            f"regexp_like({subject_sql}, {sql_text(_anchor_pattern(rewritten, flags))})"
        )
    try:
        pc.match_substring_regex(pa.array([""]), _anchor_pattern(pattern, flags))
    except pa.ArrowInvalid as exc:
        raise UnsupportedRuleError(
            f"This pattern repeats a group and isn't safe: {exc}"
        ) from exc
    return dynamic_full_match_sql(spark, subject_sql, sql_text(pattern), flags)


def dynamic_full_match_sql(
    spark: SparkSession, subject_sql: str, pattern_sql: str, flags: str = ""
) -> str:
    """Build a predicate like `full_match_sql` for a pattern that may vary by row."""

    def match(subjects: pa.Array, patterns: pa.Array) -> pa.Array:
        result = pa.nulls(len(subjects), pa.bool_())
        for pattern in patterns.unique().drop_null():
            mask = pc.equal(patterns, pattern).fill_null(False)
            matches = pc.match_substring_regex(subjects.filter(mask), pattern.as_py())
            result = pc.replace_with_mask(result, mask, matches)
        return result

    with _UDF_REGISTRATION_LOCK:
        if not spark.catalog.functionExists(_LINEAR_MATCH_UDF):
            spark.udf.register(_LINEAR_MATCH_UDF, F.arrow_udf(match, "boolean"))
    prefix, suffix = map(sql_text, _anchor_pattern("\0", flags).split("\0"))
    return f"{_LINEAR_MATCH_UDF}(string({subject_sql}), concat({prefix}, {pattern_sql}, {suffix}))"


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "''") + "'"


def _anchor_pattern(pattern: str, flags: str) -> str:
    """Anchor the pattern and apply flags. The last of `i` (ignore case) and `c` (match case) wins."""
    return rf"\A(?{re.sub('i(?=.*c)|[ce]', '', flags)}:{pattern})\z"


def _to_character_class(found: re.Match) -> str:
    if not found["choice"]:
        return found[0]
    return f"[{''.join(re.findall(_SINGLE_CHARACTER, found['choice'], re.DOTALL))}]"
