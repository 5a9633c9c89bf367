"""Reference SQL that specifies the expected query results.

Most queries have an accompanying ``sql/<name>.sql`` with the same logic in straightforward DuckDB SQL, not optimized
for scale. The tests compare the two results. A ``${name}`` placeholder expands to another spec as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
}


def list_spec_names() -> list[str]:
    return list(_SQL_FILES)


def load_spec_sql(name: str) -> str:
    """Return the SQL for ``name`` with placeholders recursively expanded, so it reads only the input tables."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_spec_sql(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
