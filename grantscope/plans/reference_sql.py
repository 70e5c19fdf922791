"""Reference SQL for the queries, in DuckDB's dialect over the stored tables.

Each ``sql/NAME.sql`` states independently what query ``NAME`` returns; tests compare the
Spark job with it.  ``sql/_inputs.sql`` holds the common table expressions the statements share
(typed exports and the participation tables).  A statement either is a ``SELECT`` or starts
with further common table expressions and ends with its ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "_inputs.sql"


def _read(name: str) -> str:
    return resources.files("grantscope.plans").joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full statement for query ``name``, shared inputs included."""
    prelude = _read(_PRELUDE).strip().rstrip(",")
    body = _read(f"{name}.sql").strip().rstrip(";")
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {prelude}{joiner}{body}"


def reference_names() -> list[str]:
    folder = resources.files("grantscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_queries() -> dict[str, str]:
    return {n: reference_sql(n) for n in reference_names()}
