"""Independent DuckDB statements of what some models return.

Each ``sql/<model>.sql`` file states one model over the raw tables
(registered as DuckDB views under their own names) for the default business
date.  They are a second, separately written definition used to test the
Spark models; they are not used to compute anything.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_statements() -> dict[str, str]:
    """``{model name: SQL text}`` for every statement in ``sql/``."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
