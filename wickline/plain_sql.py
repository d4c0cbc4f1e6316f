"""The queries restated in plain SQL (DuckDB dialect), as a readable definition and an independent check.

Each `sql/<name>.sql` file lies beside the code that computes the same thing. A first line `-- uses: a, b`
makes the results of other files available to it as tables, and `a_on_b` stands for `a` with the rows of `b`
in the place of the exchange `bars`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def load_statement(name: str) -> str:
    """The named SQL as one statement over the landed tables."""
    return _build_statement(name, _read_sql_files())


def load_statements() -> dict[str, str]:
    """The statement of every SQL file, by name."""
    return {name: load_statement(name) for name in sorted(_read_sql_files())}


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "jobs", "streaming")
        for file in (resources.files("wickline") / package / "sql").iterdir()
    }


def _build_statement(name: str, texts: dict[str, str]) -> str:
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})"
        for step, text in _steps(name, texts).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}\n"


def _steps(name: str, texts: dict[str, str]) -> dict[str, str]:
    """The named tables that `name` needs, each before its first use, ending with itself."""
    if name not in texts:
        query, source = name.split("_on_")
        return _steps(source, texts) | {
            name: _build_statement(query, texts | {"bars": f"SELECT * FROM {source}\n"})
        }
    uses, steps = _USES_PATTERN.match(texts[name]), {}
    for used in uses[1].split(", ") if uses else []:
        steps |= _steps(used, texts)
    return steps | {name: texts[name]}
