"""Reference SQL definitions of the jobs' expected output.

Each ``sql/<name>.sql`` next to the jobs is a DuckDB reference query for the job of that name, not written to
scale; ``{{ other_name }}`` inlines another definition. The tests compare job output against these queries.
Definitions omit nondeterministic columns, such as load timestamps.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a definition as a self-contained query over the input tables."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(query: str) -> str:
    """Replace each ``{{ name }}`` placeholder with its definition as a subquery."""
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{load_sql_definition(match[1])})", query
    )
