"""Release-date parsing that behaves the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy', 'yyyy-M' or 'yyyy-M-d'; missing parts default to 1.
_DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?\z"


def parse_release_date(c: str | Column) -> Column:
    """Text to date; anything else (also impossible dates) gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def release_year(c: str | Column = "release_date") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c)
