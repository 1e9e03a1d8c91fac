"""Text keys that the jobs deliberately do not apply, used by reports that expose variants.

Spark has no built-in Unicode normalization, so the canonical form is a vectorized pandas UDF. It
is meant to run on distinct texts after an aggregation, never on every row. The UDF body is built
inside a function so that it is shipped to the Python workers by value and needs no installed
copy of this package there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical_text_udf():
    import unicodedata

    def canonical(s: str | None) -> str | None:
        if s is None:
            return None
        return unicodedata.normalize("NFC", s.strip()).lower()

    @F.pandas_udf(T.StringType())
    def canonical_text(texts: pd.Series) -> pd.Series:
        """Trimmed of white space, NFC-normalized and lower-cased."""
        return texts.map(canonical)

    return canonical_text


canonical_text = _canonical_text_udf()
