"""Reference implementations of selected queries in DuckDB SQL, used to validate their results."""

from importlib.resources import files


def read_sql_definition(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
