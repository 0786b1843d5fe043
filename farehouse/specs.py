"""SQL specifications of the queries.

Each query that can be expressed in SQL has a simple DuckDB reference implementation in `sql/<query>.sql`
next to its module, and the tests compare the two results. Specifications can reference the extract's
tables by name, as well as the layers that `trip_layers.sql` derives from them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

TRIP_LAYERS = Path(__file__).with_name("trip_layers.sql")


def with_trip_layer_ctes(sql: str) -> str:
    """Prepend the shared trip layer CTEs to `sql` to form a complete statement."""
    return f"{TRIP_LAYERS.read_text()}\nSELECT * FROM (\n{sql}\n)"


def load_spec_sql(query: Callable) -> str | None:
    """Return the SQL specification for a query, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_trip_layer_ctes(path.read_text()) if path.exists() else None
