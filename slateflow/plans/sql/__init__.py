"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the same rows as the query of that name
over the five tables registered as views under their table names. The
tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    from slateflow.plans.sql.model_oracles import ORACLES
    out = dict(ORACLES)
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
