"""DuckDB statements that state what a report returns, used to check the Spark jobs.

Each ``sql/<query>.sql`` file reads the raw tables as views under their own
names and returns the same columns as the job of that name.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("emporium.plans") / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
