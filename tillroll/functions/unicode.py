"""Unicode normalization, which Spark has no built-in function for.

An Arrow-batched pandas UDF applies Python's ``unicodedata.normalize``; it
only runs on register names, a small column next to the sales feed.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# shipped by value: executors run it without importing this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def person_name_key(name: Column) -> Column:
    """NFC, lower case, runs of white space collapsed to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(nfc(name)), r"\s+", " "))
