"""Text rules used by validation: whitespace trimming and the item-name pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed by trimming: ASCII and Unicode spaces, tabs and line breaks
# (Spark's own trim() only removes the space character).
_WS = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# Valid catalog item name after trimming: a letter or digit, then up to 59 of
# letters, digits, space, underscore, dot or hyphen (ASCII only).
ITEM_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9 _.-]{0,59}"

# Price bounds of a catalog item, in cents, inclusive.
MIN_PRICE_CENTS = 0
MAX_PRICE_CENTS = 500_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(col_(c), f"^{_WS}+|{_WS}+$", "")


def has_outer_ws(c: Column | str) -> Column:
    """True when the text starts or ends with whitespace."""
    return col_(c).rlike(f"^{_WS}|{_WS}$")


def full_match(c: Column | str, pattern: str) -> Column:
    r"""Whole-string regex match; ``\z`` so a trailing newline does not pass."""
    return col_(c).rlike(f"^(?:{pattern})\\z")


def valid_item_name(c: Column | str) -> Column:
    """The trimmed name fully matches the item-name pattern (null is invalid)."""
    return F.coalesce(full_match(trim_ws(c), ITEM_NAME_PATTERN), F.lit(False))


def valid_price(c: Column | str) -> Column:
    return F.coalesce(col_(c).between(MIN_PRICE_CENTS, MAX_PRICE_CENTS), F.lit(False))


def contains_ci(c: Column | str, needle: str) -> Column:
    """Literal, case-blind substring test (``%`` and ``_`` are plain characters)."""
    return F.locate(needle.lower(), F.lower(col_(c))) > 0


def ilike_contains(c: Column | str, term: str) -> Column:
    """Case-blind SQL pattern ``%term%`` where ``%`` and ``_`` in ``term`` are wildcards."""
    return col_(c).ilike(f"%{term}%")
