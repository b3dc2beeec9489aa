"""Runnable jobs: each takes a Spark session and a folder of source tables.

Some jobs have a reference statement in ``sql/`` that states their result in plain
SQL over the same tables (registered as views under their own names); the tests
compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
