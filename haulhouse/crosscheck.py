"""DuckDB reference queries that define the expected output of each Spark job or report.

Each ``sql/<name>.sql`` sits next to the code it validates and reads the extracts as tables. An optional
first line, ``-- uses: a, b``, declares the other queries it depends on. The queries are written for
clarity and independently of the Spark plans, using unpartitioned windows and plain joins.
"""

import re
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


class SqlCatalog:
    """Index of the SQL files under the given root directories, keyed by name."""

    def __init__(self, *roots: Path):
        self._files = {
            file.stem: file
            for root in roots or (SQL_LIBRARY_DIR,)
            for file in root.rglob("sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained statement with all of the query's dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._text(cte)}\n)" for cte in self._in_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8").strip()

    def _in_order(self, name: str) -> list[str]:
        header = re.match(r"-- uses: (.+)", self._text(name))
        dependencies = header[1].split(", ") if header else []
        return [
            *dict.fromkeys(
                cte for dependency in dependencies for cte in self._in_order(dependency)
            ),
            name,
        ]
