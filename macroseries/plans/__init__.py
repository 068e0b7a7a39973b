"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the stored tables
from ``data_dir`` and returns a DataFrame.

Some jobs have a DuckDB statement beside them (``<name>.sql``) that states
the same result over the same tables; the tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
