"""Result SQL kept beside the operators it checks.

Each ``<name>.sql`` file states one result in plain SQL over the raw tables, so a
second engine can recompute it independently of the Spark plan. A file may begin
with ``-- uses: a, b`` to build on other files; :func:`compose` inlines those as
common table expressions so the returned text is self-contained.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def load(name: str) -> str:
    return _index()[name].read_text()


def _dependencies(name: str, seen: list[str]) -> None:
    for match in _USES.finditer(load(name)):
        for dep in (d.strip() for d in match.group(1).split(",")):
            if dep and dep not in seen:
                _dependencies(dep, seen)
                seen.append(dep)


def compose(name: str) -> str:
    """Self-contained SQL for ``name`` with every dependency inlined as a CTE."""
    deps: list[str] = []
    _dependencies(name, deps)
    body = load(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{load(dep).strip().rstrip(';')}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
