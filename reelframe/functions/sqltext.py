"""SQL text fragments for the DuckDB reference queries that sit beside the
operators.  They state exact half-away-from-zero rounding with integer
arithmetic, so a reference query and its Spark operator agree to the last
digit.
"""

from __future__ import annotations


def units(x: str, scale: int) -> str:
    return f"CAST(round(({x}) * {10**scale}) AS HUGEINT)"


def round_ratio(total: str, divisor: str, scale: int, places: int) -> str:
    """total / divisor (integer units at scale) rounded half away from zero to places."""
    d = f"(({divisor}) * {10 ** (scale - places)})"
    return f"(CASE WHEN {d} > 0 THEN sign({total}) * ((2 * abs({total}) + {d}) // (2 * {d})) / {10**places}.0 END)"


def exact_sum(x: str, places: int = 2, scale: int = 2) -> str:
    return round_ratio(f"sum({units(x, scale)})", "1", scale, places)


def exact_mean(x: str, places: int, scale: int = 6) -> str:
    return round_ratio(f"sum({units(x, scale)})", f"count({x})", scale, places)


def profit(r: str = "revenue_musd", b: str = "budget_musd") -> str:
    return f"(({units(r, 2)} - {units(b, 2)}) / 100.0)"


def roi(r: str = "revenue_musd", b: str = "budget_musd") -> str:
    rc, bc = units(r, 2), units(b, 2)
    return f"(CASE WHEN ({b}) > 0 AND ({r}) IS NOT NULL THEN sign({rc}) * ((2 * abs({rc}) * 10000 + {bc}) // (2 * {bc})) / 10000.0 END)"


def names(col: str, trim: str = "ws", distinct: bool = True) -> str:
    """A '|'-joined column as a list of names, as the operators split it."""
    parts = f"string_split(coalesce({col}, ''), '|')"
    if trim == "ws":
        parts = f"list_filter(list_transform({parts}, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')"
    elif trim == "spaces":
        parts = f"list_filter(list_transform({parts}, lambda x: trim(x)), lambda x: x <> '')"
    else:
        parts = f"list_filter({parts}, lambda x: trim(x) <> '')"
    return f"list_distinct({parts})" if distinct else parts
