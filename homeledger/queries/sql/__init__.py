"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

``<query>.sql`` implements the query of that name, using views named after the input tables.
A ``{{name}}`` placeholder expands to the contents of ``name.sql`` from this package or ``parts``.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the fully expanded SQL statements, keyed by query name."""
    file_names = sorted(
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {name.removesuffix(".sql"): _expand_template(name) for name in file_names}


def _expand_template(file_name: str) -> str:
    query_file = files(__name__) / file_name
    template = (
        query_file if query_file.is_file() else files(__name__) / "parts" / file_name
    ).read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: _expand_template(f"{match[1]}.sql"), template
    ).strip()
