"""Reference implementations of the job results in DuckDB SQL.

The ``sql`` folders next to the jobs hold one query per result, written against views named after the source tables.
A ``{{name}}`` placeholder expands to the query or expression in ``name.sql``. The tests compare each job
with the query of the same name, using the default settings and snapshot time.
"""

import re
from importlib import resources

_PACKAGES = ("candlemill.plans", "candlemill.streaming")


def load_sql_definitions() -> dict[str, str]:
    """Load all SQL definitions, keyed by name, with placeholders expanded recursively."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_template(match[1])}\n)",
            templates[name],
        )

    return {name: render_template(name) for name in sorted(templates)}
