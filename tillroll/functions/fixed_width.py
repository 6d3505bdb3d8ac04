"""Fixed-width record layouts, decoded and encoded with built-in expressions.

A layout is a list of :class:`Field`.  Decoding slices each field out of a
line by 1-based character position and converts it under one rule per kind:

* ``int``: surrounding spaces removed; an optional sign and digits that fit
  32 bits, else NULL.
* ``decimal``: the same integer times ``10^-scale``, as ``decimal(precision, scale)``.
* ``date``: the raw characters parsed with ``fmt`` when they have the shape of
  the pattern and form a real calendar date, else NULL.

A malformed field becomes NULL without touching the rest of the row.  The
fail policy is built on top of that (see :func:`strict_guard`), so it does
not depend on the session's ANSI setting.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int
    kind: str
    precision: int | None = None
    scale: int | None = None
    fmt: str | None = None

    def __post_init__(self):
        if self.kind not in ("int", "decimal", "date"):
            raise ValueError(f"unknown field kind {self.kind!r} for {self.name}")
        if self.start < 1 or self.width < 1:
            raise ValueError(f"bad position for {self.name}: start={self.start} width={self.width}")


# The sales line: positions 1-5 sale id, 6-10 customer id, 11-15 product id,
# 16-23 amount in cents (two implied decimals), 24-31 sale date yyyyMMdd.
SALES_LAYOUT = (
    Field("sale_id", 1, 5, "int"),
    Field("customer_id", 6, 5, "int"),
    Field("product_id", 11, 5, "int"),
    Field("amount", 16, 8, "decimal", precision=10, scale=2),
    Field("sale_date", 24, 8, "date", fmt="yyyyMMdd"),
)

SALES_COLUMNS = tuple(f.name for f in SALES_LAYOUT)
RECORD_WIDTH = max(f.start + f.width - 1 for f in SALES_LAYOUT)


def layout_from_rows(rows) -> tuple[Field, ...]:
    """Build a layout from rows of a layout table (field, start, width, kind, ...)."""
    fields = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        fields.append(Field(d["field"], int(d["start"]), int(d["width"]), d["kind"],
                            d.get("precision"), d.get("scale"), d.get("fmt")))
    return tuple(sorted(fields, key=lambda f: f.start))


def layout_from_table(layout_df: DataFrame) -> tuple[Field, ...]:
    """Read a layout table, one row of configuration per field, into a tuple of fields."""
    return layout_from_rows(layout_df.collect())


def slice_field(line: Column, field: Field) -> Column:
    """The characters of a field that exist in the line (short lines give fewer)."""
    return F.substring(line, field.start, field.width)


def only_digits(line: Column, layout) -> Column:
    """Whether all characters of a record are digits: one look at the line that spares one at each field."""
    return line.rlike(f"^[0-9]{{{record_width(layout)}}}")


def _either(known: Column | None, checked: Column) -> Column:
    return checked if known is None else known | checked


def parse_int(text: Column, digits: Column | None = None) -> Column:
    """The integer in ``text``; its shape is not looked at where ``digits`` tells that it is all digits."""
    t = F.trim(text)
    return F.when(_either(digits, t.rlike(INT_PATTERN)), t.try_cast("int"))


def parse_implied_decimal(text: Column, precision: int, scale: int, digits: Column | None = None) -> Column:
    unscaled = parse_int(text, digits)
    factor = F.lit(Decimal(1).scaleb(-scale))
    return (unscaled.cast(f"decimal({max(precision, 10)},0)") * factor).try_cast(
        f"decimal({precision},{scale})")


def _date_shape(fmt: str) -> str:
    """A regex accepting exactly the digit shape of a numeric date pattern."""
    out = []
    for ch in fmt:
        out.append("[0-9]" if ch.isalpha() else re.escape(ch))
    return "^" + "".join(out) + r"\z"


def parse_date(text: Column, fmt: str, digits: Column | None = None) -> Column:
    shaped = text.rlike(_date_shape(fmt))
    if not re.fullmatch(r"(?=.*yyyy)(?=.*MM)(?=.*dd)(yyyy|MM|dd)([-/. ]?)(yyyy|MM|dd)\2(yyyy|MM|dd)", fmt):
        return F.when(shaped, F.try_to_date(text, fmt))
    # Year, month and day in any order: a cast reads them several times faster than a date pattern.
    year, month, day = (F.substring(text, fmt.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd"))
    if fmt.isalpha() and digits is not None:
        shaped = _either(digits & (F.length(text) == len(fmt)), shaped)
    return F.when(shaped & (year != "0000"), F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date"))


def decode_field(line: Column, field: Field, digits: Column | None = None) -> Column:
    raw = slice_field(line, field)
    if field.kind == "int":
        return parse_int(raw, digits)
    if field.kind == "decimal":
        return parse_implied_decimal(raw, field.precision or 10, field.scale or 0, digits)
    return parse_date(raw, field.fmt or "yyyyMMdd", digits)


def decode_columns(line: Column, layout=SALES_LAYOUT, digits: Column | None = None) -> list[Column]:
    """One typed, named column per layout field; ``digits`` is :func:`only_digits` of the line, if known."""
    return [decode_field(line, f, digits).alias(f.name) for f in layout]


def record_width(layout=SALES_LAYOUT) -> int:
    return max(f.start + f.width - 1 for f in layout)


# ---------------------------------------------------------------- encoding

def _encode_number(value: Column, width: int, name: str, signed: bool) -> Column:
    """Zero-padded text of an integral value; '-' then zero-padded digits for negatives."""
    low = -(10 ** (width - 1)) + 1 if signed else 0
    high = 10 ** width - 1
    text = F.when(value >= 0, F.lpad(value.cast("string"), width, "0")).otherwise(
        F.concat(F.lit("-"), F.lpad((-value).cast("string"), width - 1, "0")))
    return (F.when(value.isNull(), F.lit(" " * width))
            .when((value < low) | (value > high),
                  F.raise_error(F.concat(F.lit(f"{name} does not fit {width} characters: "),
                                         value.cast("string"))))
            .otherwise(text))


def encode_field(col: Column, field: Field) -> Column:
    if field.kind == "int":
        return _encode_number(col.cast("bigint"), field.width, field.name, signed=False)
    if field.kind == "decimal":
        unscaled = (col * F.lit(10 ** (field.scale or 0))).cast("decimal(38,0)").cast("bigint")
        return _encode_number(unscaled, field.width, field.name, signed=True)
    return F.when(col.isNull(), F.lit(" " * field.width)).otherwise(
        F.date_format(col, field.fmt or "yyyyMMdd"))


def encode_line(layout=SALES_LAYOUT) -> Column:
    """A fixed-width line built from the layout's columns; overflow raises."""
    parts = []
    pos = 1
    for f in sorted(layout, key=lambda x: x.start):
        if f.start > pos:
            parts.append(F.lit(" " * (f.start - pos)))
        parts.append(encode_field(F.col(f.name), f))
        pos = f.start + f.width
    return F.concat(*parts)
