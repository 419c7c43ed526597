"""DuckDB reference SQL for the queries, written independently of the Spark code.

The statements run over a data folder's tables, registered as views with the same names. The tests
compare each query's result with that of its reference statement.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def duckdb_statement(query: Callable) -> str | None:
    """Load ``<query name>.sql`` from the query's package, or return ``None`` if it is missing.

    The statement is prefixed with the common table expressions in ``shared.sql``.
    """
    package = sys.modules[query.__module__].__package__
    if (
        not package
        or not (query_file := files(package) / f"{query.__name__}.sql").is_file()
    ):
        return None
    shared_file = files(__package__) / "shared.sql"
    return f"{shared_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
