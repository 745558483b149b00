"""Jobs: load the tables from a folder, compose the operators, write the outputs."""

import os

SQL_FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement that restates what the job ``name`` returns, over tables named as
    the store's tables. Used by the tests to check each job against an independent query."""
    with open(os.path.join(SQL_FOLDER, f"{name}.sql")) as handle:
        return handle.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_FOLDER) if f.endswith(".sql"))
