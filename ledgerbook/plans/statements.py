"""Plain SQL statements of what several jobs compute, for cross-checking them.

Each ``NAME.sql`` in this folder states, over the detail tables registered as
views under their own names, the rows the job ``NAME`` returns.  They are written
for an embedded SQL engine (DuckDB dialect) and are used by the tests to compare
a Spark plan with an independent formulation of the same result.
"""

from __future__ import annotations

from importlib import resources

_HERE = "ledgerbook.plans"


def statement(name: str) -> str:
    """The SQL text of ``name`` (file ``name.sql`` beside the plan modules)."""
    return resources.files(_HERE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(_HERE).iterdir()
                  if p.name.endswith(".sql"))
