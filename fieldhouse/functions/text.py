"""Text normalisation used to suggest fixes for names that fail an exact join."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def light_normal_form(value: str | None) -> str | None:
    """Unicode NFC composition, outer white space removed, lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(StringType())
def light_normal(values: pd.Series) -> pd.Series:
    """Vectorised light_normal_form; Spark SQL has no Unicode composition function."""
    return values.map(light_normal_form, na_action="ignore")


# Matches a string that is empty or holds only white space.
BLANK_PATTERN = r"^\s*$"
