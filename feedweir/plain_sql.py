"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps these queries in its ``sql`` folder, named after the job. They read the landed
inputs as views and are written for clarity, not scale: they define the expected output that the
tests compare each job against. Shared CTEs live in ``sources/sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CTE_DIR = _PACKAGE_DIR / "sources" / "sql"


def load_statements(root_dir: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the SQL statements under ``root_dir``, keyed by name, with their CTEs prepended."""
    ctes = {path.stem: _read_sql(path) for path in sorted(_CTE_DIR.glob("*.sql"))}
    paths = (
        path for path in sorted(root_dir.rglob("*.sql")) if path.parent != _CTE_DIR
    )
    return {path.stem: _prepend_ctes(_read_sql(path), ctes) for path in paths}


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()


def _prepend_ctes(statement: str, ctes: dict[str, str]) -> str:
    used_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in ctes and name not in used_ctes:
                collect_dependencies(ctes[name])
                used_ctes[name] = f"{name} AS (\n{ctes[name]}\n)"

    collect_dependencies(statement)
    return (
        "WITH " + ",\n".join(used_ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"
    )
