"""DuckDB SQL reference implementations of the exact queries, over the same tables.

The statements validate the Spark plans and favour readability over speed. A ``${name}`` placeholder
expands to the contents of ``name.sql``; the files in ``parts`` are only used as includes.
"""

import re
from importlib import resources

_FOLDER = resources.files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in _FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return a query's SQL with all placeholders expanded recursively."""
    file = _FOLDER / f"{name}.sql"
    template = (file if file.is_file() else _FOLDER / "parts" / file.name).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: render_sql(match[1]), template).strip()
