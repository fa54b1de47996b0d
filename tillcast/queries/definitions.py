"""Reference definitions of the queries in straightforward DuckDB SQL.

Unlike the Spark plans, these are not optimized for scale, so they are easy to read and serve as an
independent check. Each file in ``sql`` may select from the raw inputs and from other definitions.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_DEFINITIONS_DIR = files(__package__) / "sql"

# Per-query overrides for :horizon_months, the only parameter in the SQL definitions.
_HORIZONS = {"forecast_long_horizon": 288}
_DEFAULT_HORIZON = 120


def is_defined(name: str) -> bool:
    return (_DEFINITIONS_DIR / f"{name}.sql").is_file()


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement over the raw inputs."""
    return build_standalone_query(
        _read_definition(name), _HORIZONS.get(name, _DEFAULT_HORIZON)
    )


def build_standalone_query(query: str, horizon_months: int = _DEFAULT_HORIZON) -> str:
    """Prepend a query's transitive dependencies as common table expressions."""
    dependencies = {}
    pending = _find_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(_read_definition(name))
            pending += dependencies[name]
    ctes = [
        f"{name} AS (\n{_read_definition(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    if ctes:
        query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
    return query.replace(":horizon_months", str(horizon_months))


def _read_definition(name: str) -> str:
    return (_DEFINITIONS_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _find_dependencies(query: str) -> list[str]:
    return list(filter(is_defined, re.findall(r"\b(?:FROM|JOIN) (\w+)", query)))
