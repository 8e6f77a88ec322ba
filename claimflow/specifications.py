"""Executable SQL specifications of each job's expected output.

Each job has a ``<job>.sql`` file next to its code that computes the same result from the raw inputs
in plain DuckDB SQL, written for clarity rather than scale. Tests compare the job's output to it.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Specifications:
    """Registry of SQL files in the package and ``extra_folders``, which may reference each other."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._files = {
            file.stem: file for folder in folders for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
        ctes: dict[str, str] = {}

        def add_cte(cte_name: str) -> None:
            query = self._files[cte_name].read_text(encoding="utf-8")
            for dependency in _TABLE_REFERENCE_PATTERN.findall(query):
                if dependency in self._files and dependency not in ctes:
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{query})"

        add_cte(name)
        return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
