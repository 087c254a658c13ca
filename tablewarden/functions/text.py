"""String normalization helpers for names, settings and descriptions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Trim and uppercase a string, treating null as empty."""
    return F.upper(strip(null_to_empty(text)))


def normalize_text(text: Column | str) -> Column:
    """Uppercase a string and remove all whitespace, treating null as empty."""
    return F.upper(F.regexp_replace(null_to_empty(text), r"\p{IsWhite_Space}+", ""))


def remove_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit(" "), F.lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if it is empty or nothing matches."""
    return non_empty(F.regexp_extract(text, pattern, group))


def map_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.create_map(*(F.lit(text) for item in mapping.items() for text in item))[
        key
    ]


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
