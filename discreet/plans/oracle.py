"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file beside this module computes one job's result from the
raw tables, registered as views under their table names.  Files that start
from the screening table use the ``screening`` common table expression of
``screening_table.sql``.  The SQL is an independent statement of the
result, used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

SCREENING = "screening_table"


def sql_text(name: str) -> str:
    return resources.files("discreet.plans.sql").joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Complete SQL per job name."""
    out = {}
    folder = resources.files("discreet.plans.sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    screening = sql_text(SCREENING) if SCREENING in names else None
    for name in names:
        body = sql_text(name)
        if name == SCREENING:
            out["screening_table_build"] = body
        elif body.lstrip().startswith("-- uses screening"):
            out[name] = f"WITH screening AS ({screening})\n{body}"
        else:
            out[name] = body
    return out
