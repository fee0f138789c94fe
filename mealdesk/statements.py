"""Reference SQL that defines the expected result of each query.

The ``.sql`` file next to a query's code is a reference implementation in DuckDB's dialect and is
not written to scale. The tests compare the two. In these files, ``$name`` is a placeholder for the
result of ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load ``name.sql``, recursively inlining the statements it references as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
