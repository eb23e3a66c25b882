"""Named queries over the stored tables.

Each query is a function of ``(spark, data_dir)`` returning a DataFrame,
where ``data_dir`` holds one ``<table>.parquet`` per input table.  Queries
with a parameter also take it as a keyword argument; the default is the
value the dashboard asks for.  Where a query's result can be stated in plain
SQL, a ``<query>.sql`` file beside the module states it over the same
tables; the tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of query ``name`` (DuckDB dialect, tables as views)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
