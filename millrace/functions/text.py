"""Words of free text.

A word is a maximal run of characters other than space, tab, line feed, carriage
return and form feed. Vertical tab and no-break space are part of words. Case,
punctuation and Unicode form are kept, so there are no empty words.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions.fields import as_column

# The word separators: space, tab, line feed, carriage return, form feed.
WORD = r"[^ \t\n\r\f]+"


def words(line: str | Column) -> Column:
    """Array of the words of a line, in order."""
    return F.regexp_extract_all(as_column(line), F.lit(WORD), 0)


@F.pandas_udf(StringType())
def fold_word(words: pd.Series) -> pd.Series:
    """NFC normal form, then full Unicode lower case.

    Spark has no Unicode normalisation function, so this runs in Python; callers
    apply it to distinct words only, never to every occurrence.
    """
    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w).lower())
