"""Reference SQL for queries whose result is fully determined.

Each query with a reference has a ``<query name>.sql`` file beside this module,
written in plain SQL over the delivered tables (as views named after them).
The tests run it on DuckDB and compare its rows with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


#: Queries whose result is stated by the SQL of another one.
SAME_AS = {
    "restart_after_failure": "load_job_applications",
    "upsert_batch_into_job_app": "load_job_applications",
}


def names() -> list[str]:
    folder = resources.files(__package__)
    return sorted([p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")] + list(SAME_AS))


def sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{SAME_AS.get(name, name)}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
