"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is a standalone query over the input tables registered as views
under their own names.  Tests run it in DuckDB and compare with the job.
Shared cleaning steps are written out in every file so each reads alone.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read()
