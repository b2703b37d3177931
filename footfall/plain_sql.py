"""Reference DuckDB SQL for the queries, used as both a readable specification and a test oracle.

Each statement lives in the ``sql`` folder next to its query and is written for clarity, not scale.
``{{name}}`` includes another statement. Include-only fragments live in ``sql/parts``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def expand_includes(sql: str) -> str:
    """Recursively expand all ``{{name}}`` includes in the SQL text."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{statement(match[1])}\n", sql)


def statement(name: str) -> str:
    """Load a query or fragment as expanded SQL. It expects views named after a data folder's tables."""
    (path,) = PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def load_statements() -> dict[str, str]:
    """Load the expanded SQL of every reference query, keyed by name."""
    return {
        path.stem: statement(path.stem)
        for path in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))
    }
