"""Normalised geography keys.

The state abbreviation and region cells come in several spellings (other
case, trailing spaces).  Reports that group by state or region use these keys
so that spellings of one place fall together; empty text joins no group.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_key(c: Column | str = "sguf") -> Column:
    """``upper(trim(sguf))``, NULL when the result is empty."""
    k = F.upper(F.trim(_col(c)))
    return F.when(k != F.lit(""), k)


def region_key(c: Column | str = "regiao_geografica") -> Column:
    """``lower(trim(regiao_geografica))``, NULL when the result is empty."""
    k = F.lower(F.trim(_col(c)))
    return F.when(k != F.lit(""), k)


@F.pandas_udf(T.StringType())
def _nfc_lower(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower()
    )


def canonical_spelling(c: Column | str) -> Column:
    """Trimmed, Unicode-composed (NFC) and lower-cased text.

    Spark has no built-in Unicode normaliser, so this is an Arrow-batched
    pandas function; apply it to distinct values, not to every row.
    """
    return _nfc_lower(_col(c))
