"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside a job states in plain SQL what the job returns,
over the raw tables registered as views under their table names.  A file may
start with ``-- uses: a, b`` to build on other reference queries (for example
'current_orders'); :func:`load` inlines those as common table expressions.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("sources", "plans", "streaming")


def _path(name: str) -> Path:
    for folder in _FOLDERS:
        candidate = _ROOT / folder / f"{name}.sql"
        if candidate.exists():
            return candidate
    raise KeyError(name)


def _parts(name: str) -> tuple[list[str], str]:
    text = _path(name).read_text()
    uses: list[str] = []
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body_lines.append(line)
    return uses, "\n".join(body_lines).strip().rstrip(";")


def _dependencies(name: str, seen: list[str]) -> list[str]:
    uses, _ = _parts(name)
    for dep in uses:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


@lru_cache(maxsize=None)
def load(name: str) -> str:
    """The reference SQL of ``name`` as one self-contained statement."""
    deps = _dependencies(name, [])
    _, body = _parts(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_parts(dep)[1]}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))
