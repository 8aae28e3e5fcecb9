"""DuckDB SQL reference implementations of the named queries.

They match the Spark logic without optimizing for scale, so they are easy to read and serve as an independent check.
Each is stored as `sql/<query name>.sql` in its query's package and reads the input tables as views.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def sql_for(query: Callable) -> str | None:
    """Return the self-contained SQL statement for a query function, or None if it has no exact SQL equivalent."""
    package = sys.modules[query.__module__].__package__
    if (
        not package
        or not (
            query_file := files(package) / "sql" / f"{query.__name__}.sql"
        ).is_file()
    ):
        return None
    shared_file = files("matchlake.sources") / "sql" / "parsed_inputs.sql"
    return f"{shared_file.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query_file.read_text(encoding='utf-8')})"
