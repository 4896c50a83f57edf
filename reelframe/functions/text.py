"""Free-text repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values of overview and tagline that mean "no text"; compared
# case-sensitively after trimming spaces.
TEXT_PLACEHOLDERS = ["No Data", "N/A", "NA", "None", "none", "n/a", ""]


def mask_placeholder(c: str | Column) -> Column:
    """Null when the space-trimmed text is a placeholder; else the text untrimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.trim(c).isin(TEXT_PLACEHOLDERS), c)



def normalized_title(c: str | Column) -> Column:
    """Title in Unicode NFC, case-folded, outer white space removed and inner runs
    of white space made one space.

    Spark has no Unicode normaliser or full case folding, so this is a
    vectorised (Arrow-batched) Python function.  It is defined as a closure
    so that it ships to executors by value, without installing the package
    there.
    """

    def normalize(titles):
        import unicodedata

        import pandas as pd

        return pd.Series(
            [None if t is None else " ".join(unicodedata.normalize("NFC", t).casefold().split()) for t in titles],
            dtype=object,
        )

    return F.pandas_udf(normalize, "string")(F.col(c) if isinstance(c, str) else c)


def composed_lower(c: str | Column) -> Column:
    """Text in Unicode NFC and lower case; a vectorised Python function for the reasons given above."""

    def compose(texts):
        import unicodedata

        import pandas as pd

        return pd.Series([None if t is None else unicodedata.normalize("NFC", t).lower() for t in texts], dtype=object)

    return F.pandas_udf(compose, "string")(F.col(c) if isinstance(c, str) else c)
