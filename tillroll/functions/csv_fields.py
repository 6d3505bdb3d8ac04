"""CSV line splitting with built-in regex functions.

Fields are split on commas outside double quotes; enclosing quotes are
removed and doubled quotes inside them unescaped.  Working on lines (rather
than through a file reader) keeps the file name and line number of every
row, which the register history and reject reports need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a leading comma, then a quoted field or anything up to the next comma.
# Possessive repeats match long quoted names without recursion.
_FIELD_RE = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def split_csv_line(line: Column) -> Column:
    """Array of the raw fields of a CSV line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Array of unquoted field texts."""
    return F.transform(split_csv_line(line), unquote)


def strict_int(text: Column) -> Column:
    """An optional sign and digits within 32 bits, no spaces; else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def empty_to_null(text: Column) -> Column:
    return F.when(F.length(text) > 0, text)
