"""Reference implementations of the queries in DuckDB SQL, independent of the Spark code.

Each file in `sql/` is one SELECT over the input tables. A first line `-- uses: a, b` makes the
results of other files available to it under their names, and `:white_space` is a placeholder for
a string literal of all whitespace characters.
"""

import re
from importlib import resources

from tablewarden.functions.text import WHITE_SPACE

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir())


def statement(name: str) -> str:
    """Build a self-contained SELECT, with its dependencies as common table expressions."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    sql = sql.replace(":white_space", f"'{WHITE_SPACE}'")
    uses_match = _USES_PATTERN.match(sql)
    if not uses_match:
        return sql
    ctes = (
        f"{dep} AS MATERIALIZED (\n{statement(dep)})"
        for dep in uses_match[1].split(", ")
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql[uses_match.end() :]})\n"
