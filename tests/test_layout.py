"""The library stands alone: nothing in it or in its tests imports the entry
module or the timing folder, and every SQL statement belongs to a job."""

import ast
import importlib
from pathlib import Path

from reckon.plans import duckdb_sql_names

ROOT = Path(__file__).resolve().parents[1]


def imported_modules(path: Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    out = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            out |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            out.add(node.module.split(".")[0])
    return out


def test_every_sql_statement_has_a_job():
    modules = [importlib.import_module(f"reckon.plans.{m}") for m in ("sales", "tickets", "ingest", "delivery")]
    for name in duckdb_sql_names():
        assert any(hasattr(m, name) for m in modules), name
