"""Reading typed values out of text cells of positional records.

All functions return Column expressions, so they run inside whole-stage code generation and
never call Python per row.  Casts are lenient: a cell that is not a number becomes NULL and the
quality rules decide later what to do with the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trimmed integer cell: optional sign, digits and an optional '.' fraction.
INT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)$"
# A trimmed decimal cell: optional sign, digits with an optional fraction, optional exponent;
# or the special values NaN and Infinity.
DOUBLE_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell(record, position: int) -> Column:
    """Zero-based element of an array; NULL when the array is NULL or too short."""
    return F.get(col_of(record), F.lit(position))


def struct_field(path: str) -> Column:
    """A nested struct field addressed by a dotted path, e.g. ``'submitter.id'``."""
    head, *rest = path.split(".")
    c = F.col(head)
    for name in rest:
        c = c.getField(name)
    return c


# White space removed at both ends of a cell: blank, tab, newline, vertical tab, form feed and
# carriage return (the characters of a regular-expression \s).
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_space(c) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def lenient_int(c) -> Column:
    """Integer value of a text cell, truncated toward zero; NULL when unreadable.

    ``' 12 '`` -> 12, ``'12.7'`` -> 12, ``'-12.7'`` -> -12, ``'.5'`` and ``'.'`` -> 0,
    ``'02134'`` -> 2134; ``''``, ``'n/a'``, ``'98101-1234'``, ``'1e2'`` or values outside
    32 bits -> NULL.
    """
    t = trim_space(c)
    whole = F.regexp_replace(t, r"^([+-]?)([0-9]*)\.[0-9]*$", "$10$2")
    return F.when(t.rlike(INT_TEXT), whole.try_cast("int"))


def lenient_double(c) -> Column:
    """Double value of a trimmed decimal text cell (exponent, NaN and Infinity accepted)."""
    t = trim_space(c)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def typed_cell(c, data_type: str, strict: bool = False) -> Column:
    """Cast a text cell to ``'string'``, ``'int'`` or ``'double'`` under the lenient rules.

    With ``strict`` a present cell that does not parse fails the query instead of becoming NULL.
    """
    if data_type == "string":
        return col_of(c)
    if data_type == "int":
        value = lenient_int(c)
    elif data_type == "double":
        value = lenient_double(c)
    else:
        raise ValueError(f"unsupported cell type {data_type!r}")
    if strict:
        bad = col_of(c).isNotNull() & value.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable {data_type} cell: "), col_of(c)))).otherwise(value)
    return value


def cast_failed(c, data_type: str) -> Column:
    """TRUE when a present, non-NULL cell does not parse under the lenient rules."""
    return col_of(c).isNotNull() & typed_cell(c, data_type).isNull()


def year_ceiling(as_of=None) -> Column:
    """Highest acceptable model year: the year of ``as_of`` (default today) plus one."""
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.year(day) + F.lit(1)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))
