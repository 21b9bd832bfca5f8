"""Reference SQL for the jobs, one file per job, written for DuckDB over the stored tables
registered as views under their own names. Tests run each statement and compare its rows with
the Spark job's."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
