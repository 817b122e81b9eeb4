"""Text normalisation that Spark's built-in functions do not offer."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name_text(s: str | None) -> str | None:
    """Unicode NFC, full case folding, outer white space removed and inner
    runs of white space turned into one space; accents are kept."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_name_text` (Arrow batches)."""
    return names.map(normalize_name_text, na_action="ignore")
