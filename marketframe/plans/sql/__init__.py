"""DuckDB SQL that states what some jobs return, used to check them.

Each ``<name>.sql`` file computes the result of the job of the same name over
the landed tables registered as views under their own names.  A file may use
another one as a subquery by writing ``{{other_name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def load_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)).strip().rstrip(";") + ")", text).strip()
