"""Ready-made jobs: each function takes a session and a folder of tables and returns a DataFrame.

Many jobs also ship a reference SQL statement (``sql/<job>.sql``, DuckDB dialect, tables as
views under their own names) stating the same result declaratively; the test suite compares
each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
