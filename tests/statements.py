"""Load the reference SQL that defines the expected query results.

The statements use DuckDB's dialect and run on views named after the input tables. They are
written for clarity rather than scale, and the tests compare the Spark results against them. Two
header directives let a file depend on others:

* ``-- uses: fastest_laps, pole_laps`` makes those results available as tables;
* ``-- replacing: laps = land_laps`` substitutes a result for a table throughout the statement.
"""

import re
from functools import cache
from pathlib import Path

from tracegap import queries


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(queries.__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text("utf-8") for path in paths}


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Return the SQL of ``<name>.sql`` with its dependencies as common table expressions."""
    replacements = dict(
        entry.split(" = ") for entry in _parse_header(name, "replacing")
    )
    ctes = {
        table: build_statement(replacement)
        for table, replacement in replacements.items()
    }
    for dependency in _resolve_dependencies(name):
        ctes.setdefault(dependency, _load_sql_files()[dependency])
    definitions = ",\n".join(f"{table} AS (\n{sql}\n)" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _parse_header(name: str, directive: str) -> list[str]:
    lines = re.findall(
        rf"^-- {directive}: (.+)$", _load_sql_files()[name], re.MULTILINE
    )
    return [entry for line in lines for entry in line.split(", ")]


def _resolve_dependencies(name: str) -> list[str]:
    return [
        *(
            table
            for dependency in _parse_header(name, "uses")
            for table in _resolve_dependencies(dependency)
        ),
        name,
    ]
