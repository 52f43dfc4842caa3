"""Independent DuckDB reference queries that define each job's expected output for tests.

Each query is named after its job and stored in the `sql` directory of the implementing package.
"""

from __future__ import annotations

from pathlib import Path


def load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
