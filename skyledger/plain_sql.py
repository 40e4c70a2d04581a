"""Reference implementations of the jobs in plain DuckDB SQL, not intended to run at scale.

Each job has one query in the ``sql`` folder next to it, and the tests compare the job's output with that query's
result. Queries may use the common table expressions (CTEs) in ``terms.sql`` and ``distance_km(lat, lon, lat, lon)``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DISTANCE_CALL_RE = re.compile(
    r"distance_km\(([\w.]+),\s+([\w.]+),\s+([\w.]+),\s+([\w.]+)\)"
)
_HAVERSINE_SQL = (
    r"(CASE WHEN \1 IS NOT NULL AND \3 IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, abs("
    r"pow(sin(radians(\3::DOUBLE - \1::DOUBLE) / 2), 2) + cos(radians(\1::DOUBLE)) * cos(radians(\3::DOUBLE))"
    r" * pow(sin(radians(\4::DOUBLE - \2::DOUBLE) / 2), 2))))) END)"
)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def statement(job_name: str) -> str:
    """Return a job's reference SQL as a self-contained query over views named after the tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{job_name}.sql")
    return expand_query(path.read_text())


def expand_query(query: str) -> str:
    """Prepend the shared CTEs to a query and inline ``distance_km`` calls."""
    return _DISTANCE_CALL_RE.sub(
        _HAVERSINE_SQL,
        f"{(_PACKAGE_DIR / 'terms.sql').read_text()}SELECT * FROM (\n{query})",
    )
