"""What the jobs compute, stated a second time in plain SQL for DuckDB.

Each package keeps the statements for its jobs in its ``sql`` folder, and the tests compare the
two. A statement reads the input tables under their names. ``{{name}}`` stands for the statement
in ``name.sql``; it is put in as a subquery, so a ``WITH`` around it can give it other input.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements(*more_packages: Path) -> dict[str, str]:
    """The complete statements of this library and of ``more_packages``, by name."""
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for root in (_PACKAGE_DIR, *more_packages)
        for path in root.glob("*/sql/*.sql")
    }

    def complete(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda part: f"(\n{complete(part[1])})", texts[name]
        )

    return {name: complete(name) for name in texts}
