"""Text helpers that match Python's notion of whitespace and line ends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII information separators Python's str.strip() also removes.
_WS = r"[\s\x1c-\x1f]"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (no-break space included), like str.strip()."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def blank_to_null(col: Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    return F.when(col != F.lit(""), col)


def first_non_empty(*cols: Column) -> Column:
    """The first argument that is neither NULL nor the empty string."""
    return F.coalesce(*[blank_to_null(c) for c in cols])
