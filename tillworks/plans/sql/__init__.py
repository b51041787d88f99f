"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour obvious correctness over performance. The tests compare each job with the
SQL file of the same name.
"""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the available reference queries, keyed by job name."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(sql_files, key=str)
    }
