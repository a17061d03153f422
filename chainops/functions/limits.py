"""Checks of counts that callers ask for."""


def row_limit(n: int, name: str = "limit") -> int:
    """``n`` if it is a whole number above 0; anything else is an error, never silently another number."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {n!r}")
    return n


def row_offset(n: int) -> int:
    """``n`` if it is a whole number of at least 0."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"offset must be a whole number of at least 0, not {n!r}")
    return n
