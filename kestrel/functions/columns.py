"""Lenient number parsing and seeded random draws as native Spark expressions.

Everything here is a ``Column`` expression, so it runs inside whole-stage
code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as written in text: digits with an optional leading minus.
WHOLE_NUMBER_RE = r"^-?[0-9]+$"
# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  NaN and Infinity are excluded.
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, type_name: str = "int", trim: bool = False) -> Column:
    """``c`` read as a whole number of ``type_name`` (int or bigint), else NULL.

    Text that is not plain digits (with an optional minus), or that overflows
    the type, gives NULL.  With ``trim`` outer blanks are removed first.
    """
    text = _as_col(c)
    if trim:
        text = F.trim(text)
    return F.when(text.rlike(WHOLE_NUMBER_RE), text.try_cast(type_name))


def decimal_number(c: Column | str, trim: bool = True) -> Column:
    """``c`` read as a finite double, else NULL (empty, ``n/a``, ``NaN``, beyond the range of doubles ...)."""
    text = _as_col(c)
    if trim:
        text = F.trim(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER_RE) & (F.abs(value) < F.lit(float("inf"))), value)


_TWO_53 = float(2 ** 53)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) fixed by ``seed`` and the row's key columns.

    The draw depends only on the row's key, never on partitioning or task
    order, so a job gives the same rows on every run and every cluster size.
    """
    h = F.xxhash64(F.lit(int(seed)), *[_as_col(k) for k in keys])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)
