"""DuckDB SQL stating the exact result of some queries, one file per query.

The files read the shop's tables as views under their own names. Tests run
them next to the Spark queries and compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``<name>.sql`` in this folder."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
