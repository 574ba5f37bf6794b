"""Reference DuckDB SQL for each query's default output, independent of its Spark implementation.

The statements are stored in the ``sql`` folder next to the query's module and expect the input tables as views
of the same name. ``$name`` expands to the contents of ``name.sql``; files prefixed with an underscore
are reusable fragments only. The tests compare every query against its reference SQL.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_sql_definitions() -> dict[str, str]:
    """Return the fully expanded SQL for each query that has a definition, keyed by query name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8")) for file in files
    }

    def render(name: str) -> str:
        return templates[name].substitute(
            {
                fragment: render(fragment)
                for fragment in templates[name].get_identifiers()
            }
        )

    return {name: render(name) for name in templates if not name.startswith("_")}
