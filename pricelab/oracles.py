"""Plain SQL statements of what several jobs return, for checking them with another engine.

Each statement reads the stored tables as views named after them and is kept
in ``pricelab/oracle/<job>.sql``. Shared building blocks are the ``.sql`` files
starting with an underscore; ``{{name}}`` in a statement is replaced by that block.
"""

from __future__ import annotations

import re
from pathlib import Path

ORACLE_DIR = Path(__file__).parent / "oracle"


def _expand(text: str) -> str:
    def sub(m):
        return _expand((ORACLE_DIR / f"_{m.group(1)}.sql").read_text().strip())
    return re.sub(r"\{\{(\w+)\}\}", sub, text)


def oracle_queries() -> dict[str, str]:
    """Job name to SQL, for every job with a statement."""
    out = {}
    for p in sorted(ORACLE_DIR.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        out[p.stem] = _expand(p.read_text().strip())
    return out
