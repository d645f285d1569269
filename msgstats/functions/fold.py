"""Case- and accent-insensitive word keys, as a unique key on a case-insensitive column sees words.

fold(w): canonical decomposition (NFD), nonspacing marks (Mn) removed, full Unicode
case folding, trailing U+0020 spaces removed. Spark has no built-in NFD or full
case folding, so this small helper runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from msgstats.functions.shipping import ensure_importable


def fold_text(word: str) -> str:
    decomposed = unicodedata.normalize("NFD", word)
    unmarked = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    return unmarked.casefold().rstrip(" ")


@F.pandas_udf(StringType())
def _fold_batch(words: pd.Series) -> pd.Series:
    return words.map(fold_text, na_action="ignore")


def fold_key(c: Column | str) -> Column:
    """The fold of a string column; NULL stays NULL."""
    ensure_importable()
    return _fold_batch(F.col(c) if isinstance(c, str) else c)
