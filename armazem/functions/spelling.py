"""One spelling for texts that people typed in different ways."""

from __future__ import annotations

from collections.abc import Iterable
from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns kept in lower case; all others are in upper case.
LOWER_CASE = ("email",)


def standard_spelling(text: str | None, lower: bool = False) -> str | None:
    """``text`` with composed accents, single spaces inside and one case; empty text is NULL."""
    if text is None:
        return None
    text = " ".join(normalize("NFC", text).split())
    return normalize("NFC", text.lower() if lower else text.upper()) or None


@F.pandas_udf(T.StringType())
def _upper(texts: pd.Series) -> pd.Series:
    return texts.map(standard_spelling)


@F.pandas_udf(T.StringType())
def _lower(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: standard_spelling(text, lower=True))


def standardised(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``rows`` with the text columns among ``columns`` in standard spelling."""
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
    return rows.withColumns({c: (_lower if c in LOWER_CASE else _upper)(c) for c in texts})
