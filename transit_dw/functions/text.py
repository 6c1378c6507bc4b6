"""Text folding for near-match comparison of place names.

Spark has no Unicode normalisation function, so folding is an Arrow-batched pandas UDF; it is
applied to distinct place names only, never to fact-sized columns.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold(text: str | None) -> str | None:
    """NFD decomposition, combining marks removed, lower-cased, white space trimmed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.lower().strip()


@F.pandas_udf(StringType())
def fold_udf(s: pd.Series) -> pd.Series:
    return s.map(fold, na_action="ignore")
