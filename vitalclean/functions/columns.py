"""Typed conversions and small column rules.

Each helper returns a ``Column`` made of built-in expressions, so it stays
inside whole-stage code generation and behaves the same with ANSI mode on or
off (every cast is a ``try_cast``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sql_text(t: str) -> str:
    return "'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'"


def without_tokens(col: str | Column, tokens: Sequence[str]) -> Column:
    """The text, or null when it is one of the missing-value spellings.

    For a named column the test is written as one SQL expression, which
    builds in a single call instead of one call per spelling.
    """
    if not tokens:
        return _c(col)
    if isinstance(col, str):
        name = "`" + col.replace("`", "``") + "`"
        listed = ", ".join(_sql_text(t) for t in tokens)
        return F.expr(f"CASE WHEN CAST({name} AS STRING) IN ({listed}) THEN NULL ELSE CAST({name} AS STRING) END")
    return F.when(~col.isin(*tokens), col)


# A decimal number written in text, optionally signed and with an exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_double(col: str | Column) -> Column:
    """Number held by a text or numeric value; null if none or not finite.

    Text must spell a decimal number; words such as ``Infinity`` and
    suffixed forms such as ``12d`` are not numbers here.
    """
    c = _c(col)
    d = c.try_cast("double")
    is_number = c.cast("string").rlike(DECIMAL_TEXT)
    return F.when(is_number & ~F.isnan(d) & (F.abs(d) != F.lit(_INF)), d)


def truncated_int(col: str | Column) -> Column:
    """Integer part toward zero of the number a text holds.

    Going through double first accepts whole numbers written ``134.0``; a
    value outside the int range becomes null.
    """
    return finite_double(col).try_cast("int")


def strict_date(col: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; any other spelling gives null."""
    c = _c(col).cast("string")
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def event_time(date: str | Column, hour: str | Column) -> Column:
    """Zone-free hour timestamp: the date plus the whole hours of ``hour``.

    Hours outside [0, 24) give null; the range is checked before the floor
    so huge values never reach the timestamp constructor.
    """
    d, h = _c(date), _c(hour)
    ok = d.isNotNull() & (h >= 0) & (h < 24)
    return F.when(
        ok,
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d), F.floor(h).cast("int"), F.lit(0), F.lit(0)
        ),
    )


def present_count(cols: Iterable[str | Column]) -> Column:
    """Number of non-null values among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + _c(c).isNotNull().cast("int")
    return total


def clip(col: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Replace a value above ``hi`` by ``hi`` and below ``lo`` by ``lo``.

    Nulls stay null and a null bound clips nothing on its side, unlike
    ``least``/``greatest``, which would turn a gap into the bound.
    """
    c, lo_c, hi_c = _c(col), _c(lo), _c(hi)
    return F.when(c > hi_c, hi_c).when(c < lo_c, lo_c).otherwise(c)


def key_eq(left, right, cols: Sequence[str], right_names: Sequence[str] | None = None) -> Column:
    """Null-safe equality of group keys, usable as a hash or sort-merge join key."""
    right_names = list(right_names or cols)
    cond = None
    for a, b in zip(cols, right_names):
        e = left[a].eqNullSafe(right[b])
        cond = e if cond is None else cond & e
    return cond
