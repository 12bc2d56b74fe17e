"""DuckDB-dialect SQL stating what each warehouse query returns.

Each ``<name>.sql`` file states one query over the staging tables (registered as
views under their names). A file may name other queries in a leading
``-- uses:`` line; ``oracle_sql`` then places those as common table
expressions in front, so every returned text runs on its own.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _ordered_deps(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)
    return seen


def oracle_sql(name: str) -> str:
    """Standalone SQL for query ``name``, with its dependencies inlined as CTEs."""
    deps = _ordered_deps(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS {name}_result"
