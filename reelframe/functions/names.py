"""Multi-valued name fields: joining arrays of structs and splitting joined strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.schemas import SEP

# Java regex that strips leading and trailing Unicode white space.
_OUTER_WS = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_field(arr: str | Column, field: str = "name", sep: str = SEP) -> Column:
    """Join one field of an array of structs, in array order.

    Null entries and null names are skipped, an empty array gives '' and a
    null array gives null.
    """
    return F.array_join(F.transform(_col(arr), lambda x: x[field]), sep)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def split_names(c: str | Column, trim: str = "ws", distinct: bool = True, sep: str = SEP) -> Column:
    """Split a joined-name string into an array of names.

    trim is 'ws' (any white space), 'spaces' (the space character only) or
    'none'.  Parts that are empty after trimming are dropped; with
    trim='none' the test for emptiness still uses space trimming but the
    part is kept as written.  A null string gives an empty array.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    if trim == "ws":
        parts = F.transform(parts, strip_ws)
        parts = F.filter(parts, lambda x: x != "")
    elif trim == "spaces":
        parts = F.transform(parts, F.trim)
        parts = F.filter(parts, lambda x: x != "")
    else:
        parts = F.filter(parts, lambda x: F.trim(x) != "")
    return F.array_distinct(parts) if distinct else parts


def is_blank_spaces(c: str | Column) -> Column:
    """True when the text is null or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def is_blank_ws(c: str | Column) -> Column:
    """True when the text is null or empty after trimming any white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")
