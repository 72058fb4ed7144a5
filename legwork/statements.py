"""DuckDB reference queries that independently define the expected results of the built-in queries.

Each package stores them in its ``sql`` folder, one file per query, named after that query. They
read the datasets as views. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


def load_sql(name: str, roots: Sequence[Path] = (PACKAGE_ROOT,)) -> str:
    """Load statement ``name`` from the packages under ``roots`` and expand its placeholders."""
    for root in roots:
        for path in root.glob(f"*/sql/{name}.sql"):
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1], roots)})", sql
            )
    raise LookupError(f"there is no statement called {name}")
