"""Reference SQL statements, in DuckDB's dialect, that the named queries are tested against."""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Build the query for `<name>.sql`, ready to run against views of the input tables.

    Dependencies declared in a `-- uses:` line are prepended as CTEs.
    An entry `a as b` includes statement `a` under the CTE name `b`.
    """
    paths = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str, cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = paths[statement_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for entry in line.split(", "):
                dependency, _, alias = entry.partition(" as ")
                add_cte(dependency, alias or dependency)
        ctes[cte_name] = sql

    add_cte(name, name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
