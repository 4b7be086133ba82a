"""Column names that keep clear of those a table already has."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with as many underscores behind it as it takes to differ from all taken names (case does not count)."""
    taken = {name.lower() for name in taken}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
