"""DuckDB SQL that states what some queries return, kept beside their code.

Each ``<name>.sql`` file computes the same result as the query of that name,
over the input tables registered as views under their own names. The tests
compare the two.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("riskspark.operators", "riskspark.plans", "riskspark.sources", "riskspark.functions")


def statement_names() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)


def statement(name: str) -> str:
    for package in _PACKAGES:
        entry = resources.files(package) / f"{name}.sql"
        if entry.is_file():
            return entry.read_text()
    raise KeyError(name)
