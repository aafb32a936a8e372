"""Plain SQL statements of what some jobs compute, one file per job.

Each file states a job's result over the base tables (``err_messages``,
``sys_roster``, ...) registered as views, in the DuckDB dialect.  They are
written independently of the Spark plans and serve as executable
specifications that the test suite compares the jobs against.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
