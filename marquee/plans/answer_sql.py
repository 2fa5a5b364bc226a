"""Plain SQL statements of what some analyses return, kept beside their code.

Each ``<name>.sql`` file in this package states the answer of the analysis of
that name over the raw catalogue tables registered as views under their own
names. The statements are written for DuckDB, so that the Spark plans can be
checked against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def answer_sql(name: str) -> str:
    """The SQL text stating what the analysis ``name`` returns."""
    return resources.files("marquee.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def answer_sql_names() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("marquee.plans").iterdir()
        if p.name.endswith(".sql")
    )
