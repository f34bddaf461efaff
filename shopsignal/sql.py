"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each is stored next to its query as ``<name>.sql``. They favor clarity over performance, and the tests
validate the Spark jobs against them. An ``$other`` placeholder expands to the subquery in ``other.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Load a SQL statement over the shop's tables, recursively inlining its subqueries."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
