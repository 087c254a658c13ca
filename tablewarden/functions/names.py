"""Dataset names (SCHEMA.TABLE), column lists and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.functions.text import non_empty, normalize, normalize_text, strip

# Physical reference-data schemas carry this prefix; models use the logical name without it.
PHYSICAL_SCHEMA_PREFIX = "SCH_REF_"

IDENTIFIER = "[A-Za-z0-9_]+"


def logical_schema(target_schema: Column | str) -> Column:
    """Return the logical schema name used by a project's model, or null if none is set."""
    return non_empty(
        F.regexp_replace(normalize(target_schema), f"^{PHYSICAL_SCHEMA_PREFIX}", "")
    )


def dataset_name(schema: Column | str, table: Column | str) -> Column:
    """Return uppercase SCHEMA.TABLE, or just TABLE if the schema is null or empty."""
    return F.upper(F.concat_ws(".", non_empty(schema), table))


def tidy_dataset(target_table: Column | str) -> Column:
    """Uppercase a hand-edited table name and trim the parts before and after its first dot."""
    return non_empty(
        F.array_join(F.transform(F.split(target_table, r"\.", 2), normalize), ".")
    )


def extract_schema_name(target_table: Column | str) -> Column:
    """Return the schema name under which a testcase is reported."""
    return F.substring_index(normalize_text(target_table), ".", 1)


def parse_column_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, uppercase, non-empty items."""
    return F.array_remove(F.transform(F.split(text, ","), normalize), "")


def is_identifier(text: Column | str) -> Column:
    return strip(text).rlike(rf"\A{IDENTIFIER}\z")
