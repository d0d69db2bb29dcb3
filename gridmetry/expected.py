"""SQL statements of what the named jobs return.

Next to a job's code lies ``<job name>.sql``: one DuckDB statement over the
tables ``readings``, ``meters``, ``grid_regions`` and ``weather`` (registered as views)
that states the job's result independently of Spark.  The tests run both and
compare them.  Jobs whose result cannot be stated as one statement (model
fits, sketches, clustering, stateful streams) have no file.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("gridmetry.operators", "gridmetry.sources", "gridmetry.plans", "gridmetry.streaming")


def expected_sql(name: str) -> str | None:
    """The SQL statement stated for job ``name``, or None."""
    for pkg in PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text()
    return None


def all_expected_sql() -> dict[str, str]:
    """Every job name with a stated SQL statement."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = f.read_text()
    return out
