"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file is a plain, unoptimised statement over the store's
tables registered as views under their own names.  A placeholder
``__OTHER__`` inlines ``other.sql`` as a subquery, so shared definitions such
as the clock rate are written once.  Tests compare the Spark queries with them.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"__([A-Z_]+)__")


def reference_sql(name: str) -> str:
    """The reference statement for ``name`` with its placeholders inlined."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1).lower()), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
