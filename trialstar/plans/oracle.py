"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<query>.sql`` file beside this module computes one job's result from
the warehouse tables registered as views under their names; the test suite
compares the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
