"""Reference SQL for the directory queries, kept beside the code that computes them.

Each ``<query>.sql`` file states, in plain SQL over tables named countries,
airports, runways, csv_lines and search_requests, what that query returns.  The
test suite runs them on DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("treeline.operators", "treeline.plans", "treeline.sources")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    for package in PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL for {name!r}")


def available() -> list[str]:
    names = []
    for package in PACKAGES:
        names += [p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
