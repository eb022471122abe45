"""SQL that states what the deterministic queries return, for checking them with DuckDB.

Each statement is its own file in ``sql/``, named after the result it
computes; it reads the source tables under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("zoneflow.plans") / "sql"
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
