"""Discover the predefined queries and load the SQL for their expected results."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "traffic",
    "layers",
    "offsets",
    "lake",
    "consumer",
    "streams",
    "promotions",
    "shoppers",
    "estimates",
)

_SHARED_SQL = Path(__file__).parent / "shared"


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's public query functions, keyed by name."""
    module = importlib.import_module(f"{__package__}.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def load_expected_sql(query: Query) -> str | None:
    """Load a query's DuckDB SQL, if any. It assumes default parameters and views of the tables."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _read_sql(path) if path.exists() else None


def expand_sql(template: str) -> str:
    """Replace each ``{{name}}`` placeholder with the contents of ``shared/name.sql``."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda m: _read_sql(_SHARED_SQL / f"{m[1]}.sql"), template
    )


def _read_sql(path: Path) -> str:
    return expand_sql(path.read_text(encoding="utf-8").strip())
