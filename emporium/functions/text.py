"""Text normalisation: words of a corpus and search keywords."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Array of the lower-cased words of ``text`` (JVM regex, no Python)."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (Spark has no built-in for it); Arrow-batched."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def normalize_keyword(kw) -> Column:
    """NFKC, lower case, trim, and one space for each run of white space.

    NFKC folds full-width letters and spaces to their ASCII forms, so the
    remaining steps run as built-in expressions. Empty results become null.
    """
    folded = F.lower(nfkc(_col(kw)))
    collapsed = F.regexp_replace(folded, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.when(trimmed != "", trimmed)
