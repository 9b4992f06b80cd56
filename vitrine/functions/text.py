"""Text helpers: space tokens and normalised search terms.

Spark has no Unicode NFKC normalisation, so search terms are produced by an
Arrow-batched pandas UDF; everything after tokenising runs in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def space_tokens(col) -> Column:
    """Split at every single U+0020, keeping empty tokens (leading, trailing, doubled spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def normalise_terms(text: str | None) -> list[str] | None:
    """NFKC, lower case, split on runs of Unicode white space, empty pieces dropped."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).lower().split()


@F.pandas_udf(T.ArrayType(T.StringType()))
def search_terms(texts: pd.Series) -> pd.Series:
    """Normalised search terms of each text (null stays null)."""
    return texts.map(normalise_terms)


def trimmed(column: Column) -> Column:
    """Text without its outer white space of any kind (tabs, line ends and Unicode spaces included)."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")
