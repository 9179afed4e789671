"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The queries share no code with the jobs, and the tests compare their results. Each file defines the
relation it is named after and may select from any other. There is one folder per job module, and
``shared/`` holds the helper relations that are not jobs.

DuckDB uses one-to-one case mapping, so results are wrong for the few letters that map to two characters, such as ß and İ.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a relation's transitive dependencies, followed by the relation itself."""
    references = re.findall(r"(?:FROM|JOIN) (\w+)", _load_definitions()[name])
    return [
        *(
            dep
            for ref in references
            if ref in _load_definitions()
            for dep in _resolve_dependencies(ref)
        ),
        name,
    ]


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*/*.sql") if path.parent.name != "shared"
    )


def build_statement(name: str) -> str:
    """Build the full query for a relation. The raw tables must be registered as views of the same name."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
