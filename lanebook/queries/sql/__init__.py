"""DuckDB SQL reference implementations of the queries, run on the tables in a data directory.

The statements favour readability over scalability, and tests compare the Spark results to them.
A statement may reference any view in ``views/`` by its file name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return the available SQL statements with their views inlined, keyed by query name."""
    views = _read(_SQL_DIR / "views")
    return {
        name: _inline_views_as_ctes(sql, views) for name, sql in _read(_SQL_DIR).items()
    }


def _read(directory: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8") for path in sorted(directory.glob("*.sql"))
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return the direct and transitive view dependencies of ``sql`` in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in views
    ]
    all_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_view_dependencies(views[name], views), name)
    )
    return list(dict.fromkeys(all_deps))


def _inline_views_as_ctes(sql: str, views: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(sql, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
