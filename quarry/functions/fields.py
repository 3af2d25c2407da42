"""Field splitting and strict number parsing as Spark column expressions.

All of these stay inside the JVM (whole-stage codegen); none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign, then digits only.
INT_TEXT = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. NaN and infinities do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` after dropping trailing empty fields.

    This is the field list a plain line splitter gives:
    ``"a,b,,"`` gives ``["a", "b"]`` and ``""`` gives ``[""]``. Trailing
    separators are removed with a plain trim, not a regular expression.
    """
    trimmed = F.rtrim(line, F.lit(sep))
    return F.split(trimmed, sep, -1)


def computed_once(value: Column) -> Column:
    """Wrap a per-row value so the optimizer evaluates it once.

    Filters are pushed below projections, which copies an expression such as
    a split into every predicate that reads it. A one-element ``explode`` is a
    boundary the optimizer does not inline, so the value is computed once per
    row and the filters read the result. Use it in ``select``.
    """
    return F.explode(F.array(value))


def field(fields: Column, index: int) -> Column:
    """Zero-based element of an array, null when it is out of range."""
    return F.get(fields, index)


def parse_int(text: Column, type_name: str = "int") -> Column:
    """Integer value of ``text`` (already trimmed), null unless it is an
    integer that fits ``type_name`` (``int`` or ``bigint``)."""
    return F.when(text.rlike(INT_TEXT), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """Double value of ``text`` (already trimmed), null unless it is a plain
    or exponent-form decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def format_double(value: Column) -> Column:
    """Text that reads back to the same double; a missing value is ``NaN``."""
    return F.coalesce(value.cast("string"), F.lit("NaN"))
