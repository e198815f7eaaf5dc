"""Reference SQL that defines the expected result of each query.

Each statement is stored in its package's ``sql`` directory, in a file named after the query. Statements
target DuckDB, read views named after the extract's tables, and favour clarity over scalability. They
can reference the shared CTEs in ``tellerlake/sql`` by file name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_expected_sql(root: Path = _PACKAGE) -> dict[str, str]:
    """Load the reference SQL in the packages under ``root`` as self-contained statements, keyed by query name."""
    shared_ctes = {
        path.stem: path.read_text() for path in sorted(_PACKAGE.glob("sql/*.sql"))
    }
    return {
        path.stem: _prepend_shared_ctes(path.read_text(), shared_ctes)
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def _prepend_shared_ctes(statement: str, shared_ctes: dict[str, str]) -> str:
    referenced = [name for name in shared_ctes if re.search(rf"\b{name}\b", statement)]
    if not referenced:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{_prepend_shared_ctes(shared_ctes[name], shared_ctes)})"
        for name in referenced
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})\n"
