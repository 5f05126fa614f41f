"""Plain SQL (DuckDB dialect) for the jobs whose result SQL alone can state exactly:
the ones that never interpret a line's JSON.  Each statement reads the input tables
under their own names."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def statement(name: str) -> str:
    """The SQL text stored in ``<name>.sql`` beside this module."""
    with open(os.path.join(_HERE, name + ".sql"), encoding="utf-8") as f:
        return f.read()


CLEAN_MEMBERSHIPS = "clean_memberships"
CONFLICTING_MEMBERSHIPS = "conflicting_memberships"
LISTED_CAPTURE_LINES = "listed_capture_lines"
UNMATCHED_MANIFEST_PATHS = "unmatched_manifest_paths"
CAPTURED_LINE_COUNT = "captured_line_count"
