"""Reference SQL definitions of the jobs' results.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect, over views named after the
input tables. They favor readability over scalability and use the jobs' default parameters.
The tests compare every job with its definition.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def has_definition(name: str) -> bool:
    """Return whether the result has an exact SQL definition; estimates and models have none."""
    return name in _files()


def load_definition(name: str) -> str:
    """Load the named SQL definition, expanding each ``{other}`` placeholder into a subquery."""
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
