"""Look up queries and their SQL statements by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Mapping
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_QUERIES_DIR = Path(__file__).parent
_STATEMENT_REF_PATTERN = re.compile(r"\$([a-z_]+)")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every topic package, keyed by name."""
    topics = (
        topic.name for topic in pkgutil.iter_modules([str(_QUERIES_DIR)]) if topic.ispkg
    )
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in topics)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_QUERIES_DIR.glob("*/*.sql"))}


def expand_sql_references(sql: str, overrides: Mapping[str, str] | None = None) -> str:
    """Make `sql` self-contained by defining each `$name` reference as a common table expression (CTE).

    `$name` refers to the statement of that name, and `$name_with_late` to the same statement over the export plus
    its late events. `overrides` maps names to self-contained SQL to use instead.
    """
    ctes = dict(overrides or {})

    def resolve_reference(match: re.Match) -> str:
        name = match[1]
        base_name = match[1].removesuffix("_with_late")
        if name not in ctes:
            ctes[name] = (
                _STATEMENT_REF_PATTERN.sub(
                    resolve_reference,
                    statement_files()[name].read_text(encoding="utf-8"),
                )
                if name == base_name
                else build_sql_statement(
                    base_name, {"web_events": build_sql_statement("delivered_events")}
                )
            )
        return name

    body = _STATEMENT_REF_PATTERN.sub(resolve_reference, sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})\n" if ctes else body


def build_sql_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained DuckDB statement for the default window, over views named after the input tables."""
    return expand_sql_references(
        statement_files()[name].read_text(encoding="utf-8"), overrides
    )
