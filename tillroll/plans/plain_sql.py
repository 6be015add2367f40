"""DuckDB reference queries for the jobs' expected output under the example settings.

The queries live in the `sql` folder next to each job and use none of the jobs' skew mitigations, which
makes them an independent check of that logic.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent.parent


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql` with its subqueries inlined."""
    (path,) = _PACKAGE.glob(f"**/sql/{name}.sql")
    return inline_subqueries(path.read_text(encoding="utf-8"))


def inline_subqueries(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement, in parentheses."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_sql(match[1])})", statement)
