"""Parting the rows of a large table by whether their key may be among some others, without moving them.

The keys become a filter of a fixed number of bits, which is broadcast.  A join
then needs to move only the rows that may have a partner.  With very many keys
the filter fills up and keeps more rows back; results never depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, sent as rows of 64.
BITS = 1 << 23


def part_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be in keys, and those whose key surely is not; null keys are among the latter."""
    free = max(rows.columns, key=len)
    at, bits = f"{free}_at", f"{free}_bits"
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = keys.where(F.col(key).isNotNull()).groupBy(F.shiftright(place, 6).alias(at)).agg(F.bit_or(bit).alias(bits))
    told = rows.join(F.broadcast(words), F.shiftright(place, 6) == F.col(at), "left")
    held = F.col(key).isNotNull() & (F.coalesce(F.col(bits), F.lit(0)).bitwiseAND(bit) != 0)
    return told.where(held).select(*rows.columns), told.where(~held).select(*rows.columns)
